-- Daily figures per product category.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT CAST(s.date_vente AS DATE) AS date, p.categorie, count(*) AS nb_ventes,
       CAST(sum(s.quantite) AS BIGINT) AS unites, CAST(sum(s.montant_total) AS DECIMAL(28,2)) AS ca_total
FROM silver s LEFT JOIN catalogue_produits p USING (produit_id)
WHERE s.date_vente IS NOT NULL GROUP BY 1, 2
