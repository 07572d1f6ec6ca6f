-- Open version 1 of every customer of load 1.
WITH deduped AS (
  SELECT e.*, c.date_effet
  FROM extraits_clients e JOIN chargements c USING (load_id)
  WHERE e.client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.load_id, e.client_id
    ORDER BY e.updated_at DESC, e.email ASC NULLS FIRST, e.ville ASC NULLS FIRST,
             e.segment ASC NULLS FIRST, e.nom ASC NULLS FIRST, e.prenom ASC NULLS FIRST,
             e.created_at ASC NULLS FIRST) = 1
)
SELECT sha256(CAST(client_id AS VARCHAR) || ':1') AS client_key, client_id, nom, prenom,
       email, ville, segment, date_effet AS date_debut, CAST(NULL AS DATE) AS date_fin,
       TRUE AS est_courant, 1 AS version
FROM deduped WHERE load_id = 1
