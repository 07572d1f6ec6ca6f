-- Silver sales over every row received up to load 10.
SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
FROM ventes_brutes
WHERE recu_le <= (SELECT horodatage FROM chargements WHERE load_id = 10)
QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
