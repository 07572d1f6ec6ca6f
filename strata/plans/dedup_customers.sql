-- One row per customer of load 10: latest update, then smallest attributes.
SELECT client_id, nom, prenom, email, ville, segment, created_at, updated_at
FROM extraits_clients
WHERE load_id = 10 AND client_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY client_id
  ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
           segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
           created_at ASC NULLS FIRST) = 1
