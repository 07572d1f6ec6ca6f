-- Silver sales: one row per vente_id, latest created_at, then earliest recu_le.
SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
FROM ventes_brutes
QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
