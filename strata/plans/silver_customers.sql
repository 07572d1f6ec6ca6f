-- Load 10's customers: deduplicated, names standardised, well-formed e-mails only.
WITH deduped AS (
  SELECT * FROM extraits_clients WHERE load_id = 10 AND client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
)
SELECT client_id, upper(nom) AS nom, CASE WHEN prenom IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(prenom, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS prenom, email, ville, segment, created_at, updated_at
FROM deduped
WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
