-- History rebuilt from every observed customer row, in update order.
WITH obs AS (
  SELECT * FROM extraits_clients WHERE client_id IS NOT NULL
), compared AS (
  SELECT *, row_number() OVER w AS pos,
         lag(email) OVER w AS prev_email, lag(ville) OVER w AS prev_ville,
         lag(segment) OVER w AS prev_segment
  FROM obs
  WINDOW w AS (PARTITION BY client_id ORDER BY updated_at, load_id, email ASC NULLS FIRST,
               ville ASC NULLS FIRST, segment ASC NULLS FIRST, nom ASC NULLS FIRST,
               prenom ASC NULLS FIRST)
), opened AS (
  SELECT * FROM compared
  WHERE pos = 1 OR email IS DISTINCT FROM prev_email OR ville IS DISTINCT FROM prev_ville
     OR segment IS DISTINCT FROM prev_segment
), versions AS (
  SELECT *, row_number() OVER w AS v, lead(CAST(updated_at AS DATE)) OVER w AS next_start
  FROM opened WINDOW w AS (PARTITION BY client_id ORDER BY pos)
)
SELECT sha256(CAST(client_id AS VARCHAR) || ':' || CAST(v AS VARCHAR)) AS client_key,
       client_id, nom, prenom, email, ville, segment,
       CAST(updated_at AS DATE) AS date_debut,
       CAST(next_start - INTERVAL 1 DAY AS DATE) AS date_fin,
       next_start IS NULL AS est_courant, CAST(v AS INTEGER) AS version
FROM versions
