-- Rows written by each stage of load 10.
WITH deduped AS (
  SELECT e.*, c.date_effet
  FROM extraits_clients e JOIN chargements c USING (load_id)
  WHERE e.client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.load_id, e.client_id
    ORDER BY e.updated_at DESC, e.email ASC NULLS FIRST, e.ville ASC NULLS FIRST,
             e.segment ASC NULLS FIRST, e.nom ASC NULLS FIRST, e.prenom ASC NULLS FIRST,
             e.created_at ASC NULLS FIRST) = 1
), compared AS (
  SELECT *, lag(load_id) OVER w AS prev_load,
         lag(email) OVER w AS prev_email, lag(ville) OVER w AS prev_ville,
         lag(segment) OVER w AS prev_segment
  FROM deduped WINDOW w AS (PARTITION BY client_id ORDER BY load_id)
), opened AS (
  SELECT * FROM compared
  WHERE prev_load IS NULL OR email IS DISTINCT FROM prev_email
     OR ville IS DISTINCT FROM prev_ville OR segment IS DISTINCT FROM prev_segment
), versions AS (
  SELECT *, row_number() OVER w AS v, lead(date_effet) OVER w AS next_start
  FROM opened WINDOW w AS (PARTITION BY client_id ORDER BY load_id)
), history AS (
  SELECT sha256(CAST(client_id AS VARCHAR) || ':' || CAST(v AS VARCHAR)) AS client_key,
         client_id, nom, prenom, email, ville, segment,
         date_effet AS date_debut, CAST(next_start - INTERVAL 1 DAY AS DATE) AS date_fin,
         next_start IS NULL AS est_courant, CAST(v AS INTEGER) AS version
  FROM versions
)
, sales AS (
  SELECT * FROM ventes_brutes WHERE recu_le <= (SELECT horodatage FROM chargements WHERE load_id = 10)
), silver_sales AS (
  SELECT * FROM sales
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), silver_clients AS (
  SELECT * FROM extraits_clients WHERE load_id = 10 AND client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
)
SELECT 'bronze_clients' AS etape, (SELECT count(*) FROM extraits_clients WHERE load_id = 10) AS lignes
UNION ALL SELECT 'bronze_produits', (SELECT count(*) FROM catalogue_produits)
UNION ALL SELECT 'bronze_ventes', (SELECT count(*) FROM sales)
UNION ALL SELECT 'silver_clients', (SELECT count(*) FROM silver_clients
  WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
UNION ALL SELECT 'silver_ventes', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'dim_client', (SELECT count(*) FROM history)
UNION ALL SELECT 'gold_ventes_quotidiennes', (SELECT count(DISTINCT coalesce(CAST(CAST(date_vente AS DATE) AS VARCHAR), 'none')) FROM silver_sales)
