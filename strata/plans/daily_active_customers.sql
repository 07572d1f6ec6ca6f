-- Distinct buying customers and sales per day.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT CAST(date_vente AS DATE) AS date, count(DISTINCT client_id) AS clients, count(*) AS ventes
FROM silver WHERE date_vente IS NOT NULL GROUP BY 1
