-- Customers of one city with names at most one edit apart: every pair compared character by character.
WITH latest AS (
  SELECT * FROM extraits_clients
  WHERE load_id = 10 AND client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
), named AS (
  SELECT client_id, upper(trim(ville, ' ')) AS ville,
         upper(trim(nom, ' ')) || ' ' || upper(trim(prenom, ' ')) AS name
  FROM latest WHERE trim(ville, ' ') <> '' AND trim(nom, ' ') <> '' AND trim(prenom, ' ') <> ''
), pairs AS (
  SELECT a.client_id AS client_a, b.client_id AS client_b,
         CASE WHEN length(a.name) <= length(b.name) THEN a.name ELSE b.name END AS short,
         CASE WHEN length(a.name) <= length(b.name) THEN b.name ELSE a.name END AS long
  FROM named a JOIN named b ON a.ville = b.ville AND a.client_id < b.client_id
  WHERE abs(length(a.name) - length(b.name)) <= 1
)
SELECT client_a, client_b, CAST(short <> long AS INTEGER) AS distance
FROM pairs
WHERE short = long OR len(list_filter(range(1, length(long) + 1), lambda i:
  left(short, i - 1) = left(long, i - 1)
  AND substr(short, CASE WHEN length(short) = length(long) THEN i + 1 ELSE i END) = substr(long, i + 1))) > 0
