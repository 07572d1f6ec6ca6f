-- Product hub over catalogue keys and the product keys of sales.
WITH sold AS (
  SELECT produit_id, min(recu_le) AS first_sale FROM ventes_brutes
  WHERE produit_id IS NOT NULL GROUP BY produit_id
), keys AS (
  SELECT produit_id FROM catalogue_produits UNION SELECT produit_id FROM sold
)
SELECT sha256(CAST(k.produit_id AS VARCHAR)) AS hk_produit, k.produit_id,
       CASE WHEN k.produit_id IN (SELECT produit_id FROM catalogue_produits)
            THEN 'catalogue_produits' ELSE 'ventes_brutes' END AS record_source,
       s.first_sale AS load_date
FROM keys k LEFT JOIN sold s USING (produit_id)
