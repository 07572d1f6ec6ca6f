-- Each distinct e-mail value, whether the whole value is a well-formed address, and its rows.
SELECT email,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), FALSE) AS valide,
       count(*) AS lignes
FROM extraits_clients GROUP BY email
