-- Well-formed data lines of the clients extract files, typed.
WITH lines AS (
  SELECT fichier, num_ligne, ligne,
         CASE WHEN suffix(ligne, chr(13)) THEN ligne[1:-2] ELSE ligne END AS txt
  FROM lignes_csv
), data AS (
  SELECT *, string_split(txt, ',') AS f FROM lines WHERE num_ligne <> 1 AND txt <> ''
)
SELECT fichier, num_ligne,
       CASE WHEN regexp_full_match(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS client_id,
       nullif(f[2], '') AS nom,
       nullif(f[3], '') AS prenom,
       nullif(f[4], '') AS email,
       nullif(f[5], '') AS ville,
       nullif(f[6], '') AS segment,
       CASE WHEN regexp_full_match(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[7] AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[8] AS TIMESTAMP) END AS updated_at
FROM data
WHERE starts_with(fichier, 'clients_') AND len(f) = 8
  AND (f[1] = '' OR CASE WHEN regexp_full_match(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL) AND (f[7] = '' OR CASE WHEN regexp_full_match(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[7] AS TIMESTAMP) END IS NOT NULL) AND (f[8] = '' OR CASE WHEN regexp_full_match(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[8] AS TIMESTAMP) END IS NOT NULL)
