-- Bronze customers as of load 5: the rows of the latest load not after it.
WITH chosen AS (SELECT max(load_id) AS load_id FROM chargements WHERE load_id <= 5)
SELECT e.load_id, e.client_id, e.nom, e.prenom, e.email, e.ville, e.segment, e.created_at,
       e.updated_at, c.horodatage AS ingestion_timestamp
FROM extraits_clients e JOIN chosen USING (load_id) JOIN chargements c USING (load_id)
