-- Data lines of the extract files that fit no schema, with the reason.
WITH lines AS (
  SELECT fichier, num_ligne, ligne,
         CASE WHEN suffix(ligne, chr(13)) THEN ligne[1:-2] ELSE ligne END AS txt
  FROM lignes_csv
), data AS (
  SELECT *, string_split(txt, ',') AS f FROM lines WHERE num_ligne <> 1 AND txt <> ''
)
SELECT fichier, num_ligne, ligne,
       CASE WHEN len(f) <> 7 THEN 'champs' ELSE 'type' END AS raison
FROM data
WHERE starts_with(fichier, 'ventes_') AND (len(f) <> 7 OR NOT ((f[1] = '' OR CASE WHEN regexp_full_match(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL) AND (f[2] = '' OR CASE WHEN regexp_full_match(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL) AND (f[3] = '' OR CASE WHEN regexp_full_match(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END IS NOT NULL) AND (f[4] = '' OR CASE WHEN regexp_full_match(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[4] AS TIMESTAMP) END IS NOT NULL) AND (f[5] = '' OR CASE WHEN regexp_full_match(f[5], '^-?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END IS NOT NULL) AND (f[6] = '' OR CASE WHEN regexp_full_match(f[6], '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END IS NOT NULL) AND (f[7] = '' OR CASE WHEN regexp_full_match(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[7] AS TIMESTAMP) END IS NOT NULL)))
UNION ALL
SELECT fichier, num_ligne, ligne,
       CASE WHEN len(f) <> 8 THEN 'champs' ELSE 'type' END AS raison
FROM data
WHERE starts_with(fichier, 'clients_') AND (len(f) <> 8 OR NOT ((f[1] = '' OR CASE WHEN regexp_full_match(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL) AND (f[7] = '' OR CASE WHEN regexp_full_match(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[7] AS TIMESTAMP) END IS NOT NULL) AND (f[8] = '' OR CASE WHEN regexp_full_match(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(f[8] AS TIMESTAMP) END IS NOT NULL)))
UNION ALL
SELECT fichier, num_ligne, ligne, 'champs' AS raison
FROM data WHERE NOT starts_with(fichier, 'ventes_') AND NOT starts_with(fichier, 'clients_')
