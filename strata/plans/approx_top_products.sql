-- Products with at least 1 % of the Silver sales that have a product (exact counts).
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), counts AS (
  SELECT produit_id, count(*) AS ventes_approx FROM silver WHERE produit_id IS NOT NULL GROUP BY 1
)
SELECT produit_id, ventes_approx FROM counts
WHERE ventes_approx >= 0.01 * (SELECT sum(ventes_approx) FROM counts)
