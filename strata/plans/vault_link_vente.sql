-- Sale link: each distinct sale, customer and product combination.
SELECT sha256(CAST(vente_id AS VARCHAR) || '|' || CAST(client_id AS VARCHAR) || '|'
              || CAST(produit_id AS VARCHAR)) AS hk_link,
       sha256(CAST(vente_id AS VARCHAR)) AS hk_vente,
       sha256(CAST(client_id AS VARCHAR)) AS hk_client,
       sha256(CAST(produit_id AS VARCHAR)) AS hk_produit,
       vente_id, client_id, produit_id, min(recu_le) AS load_date, 'ventes_brutes' AS record_source
FROM ventes_brutes
WHERE client_id IS NOT NULL AND produit_id IS NOT NULL
GROUP BY vente_id, client_id, produit_id
