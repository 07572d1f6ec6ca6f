-- Every state of every sale, as first delivered.
SELECT sha256(CAST(vente_id AS VARCHAR)) AS hk_vente, created_at, recu_le AS load_date,
       date_vente, quantite, montant_total, 'ventes_brutes' AS record_source
FROM ventes_brutes
QUALIFY row_number() OVER (PARTITION BY vente_id, created_at ORDER BY recu_le) = 1
