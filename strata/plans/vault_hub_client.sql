-- Customer hub: each key with the instant of the first load that carried it.
WITH firsts AS (
  SELECT client_id, min(load_id) AS load_id FROM extraits_clients
  WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT sha256(CAST(client_id AS VARCHAR)) AS hk_client, client_id, c.horodatage AS load_date,
       'extraits_clients' AS record_source
FROM firsts JOIN chargements c USING (load_id)
