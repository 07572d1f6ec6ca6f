-- Customers that differ between the extracts of loads 8 and 9.
WITH a AS (
  SELECT * FROM extraits_clients WHERE load_id = 8 AND client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
), b AS (
  SELECT * FROM extraits_clients WHERE load_id = 9 AND client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
), compared AS (
  SELECT coalesce(a.client_id, b.client_id) AS client_id,
         CASE WHEN a.client_id IS NULL THEN 'ajout' WHEN b.client_id IS NULL THEN 'suppression'
              ELSE 'modification' END AS type,
         CASE WHEN a.client_id IS NULL OR b.client_id IS NULL THEN [] ELSE list_filter([
           CASE WHEN a.nom IS DISTINCT FROM b.nom THEN 'nom' END,
           CASE WHEN a.prenom IS DISTINCT FROM b.prenom THEN 'prenom' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.ville IS DISTINCT FROM b.ville THEN 'ville' END,
           CASE WHEN a.segment IS DISTINCT FROM b.segment THEN 'segment' END
         ], lambda x: x IS NOT NULL) END AS colonnes
  FROM a FULL JOIN b ON a.client_id = b.client_id
)
SELECT * FROM compared WHERE type <> 'modification' OR len(colonnes) > 0
