-- Load 10's customer rows before cleaning, after deduplication and in Silver.
WITH extract AS (SELECT * FROM extraits_clients WHERE load_id = 10),
deduped AS (
  SELECT * FROM extract WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
), kept AS (
  SELECT count(*) AS n FROM deduped
  WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
)
SELECT (SELECT count(*) FROM extract) AS lignes_bronze,
       (SELECT count(*) FROM extract WHERE client_id IS NULL) AS rejets_cle,
       (SELECT count(*) FROM deduped) AS lignes_dedup,
       (SELECT count(*) FROM deduped) - (SELECT n FROM kept) AS rejets_email,
       (SELECT n FROM kept) AS lignes_silver
