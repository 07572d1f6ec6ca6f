-- Sale hub: each sale key with its first arrival.
SELECT sha256(CAST(vente_id AS VARCHAR)) AS hk_vente, vente_id, min(recu_le) AS load_date,
       'ventes_brutes' AS record_source
FROM ventes_brutes GROUP BY vente_id
