-- Silver sales with a set customer or product key unknown elsewhere.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT vente_id, client_id, produit_id,
       client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM extraits_clients WHERE client_id IS NOT NULL) AS client_inconnu,
       produit_id IS NOT NULL AND produit_id NOT IN (SELECT produit_id FROM catalogue_produits) AS produit_inconnu
FROM silver
WHERE (client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM extraits_clients WHERE client_id IS NOT NULL))
   OR (produit_id IS NOT NULL AND produit_id NOT IN (SELECT produit_id FROM catalogue_produits))
