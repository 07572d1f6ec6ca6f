-- Silver sales whose key hash falls in the first 1 % of 10000 buckets.
SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
FROM ventes_brutes
WHERE ('0x' || substr(sha256(CAST(vente_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 < 100
QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
