-- Customer satellite: a key's attributes each time they differ from its previous load.
-- hash_diff is the SHA-256 of each attribute written as '<length>:<value>', '~' for NULL.
WITH deduped AS (
  SELECT e.*, c.horodatage
  FROM extraits_clients e JOIN chargements c USING (load_id)
  WHERE e.client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.load_id, e.client_id
    ORDER BY e.updated_at DESC, e.email ASC NULLS FIRST, e.ville ASC NULLS FIRST,
             e.segment ASC NULLS FIRST, e.nom ASC NULLS FIRST, e.prenom ASC NULLS FIRST,
             e.created_at ASC NULLS FIRST) = 1
), hashed AS (
  SELECT *, sha256(coalesce(CAST(length(nom) AS VARCHAR) || ':' || nom, '~') || coalesce(CAST(length(prenom) AS VARCHAR) || ':' || prenom, '~') || coalesce(CAST(length(email) AS VARCHAR) || ':' || email, '~') || coalesce(CAST(length(ville) AS VARCHAR) || ':' || ville, '~') || coalesce(CAST(length(segment) AS VARCHAR) || ':' || segment, '~')) AS hd FROM deduped
), compared AS (
  SELECT *, lag(hd) OVER (PARTITION BY client_id ORDER BY load_id) AS prev FROM hashed
)
SELECT sha256(CAST(client_id AS VARCHAR)) AS hk_client, horodatage AS load_date, hd AS hash_diff,
       nom, prenom, email, ville, segment, 'extraits_clients' AS record_source
FROM compared WHERE prev IS NULL OR prev <> hd
