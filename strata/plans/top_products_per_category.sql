-- Three best products by revenue per category.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), per_product AS (
  SELECT produit_id, sum(montant_total) AS ca FROM silver WHERE produit_id IS NOT NULL GROUP BY 1
)
SELECT p.categorie, CAST(row_number() OVER (PARTITION BY p.categorie ORDER BY x.ca DESC, x.produit_id) AS INTEGER) AS rang,
       x.produit_id, CAST(x.ca AS DECIMAL(28,2)) AS ca_total
FROM per_product x JOIN catalogue_produits p USING (produit_id)
WHERE x.ca IS NOT NULL AND p.categorie IS NOT NULL
QUALIFY rang <= 3
