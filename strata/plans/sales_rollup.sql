-- Revenue by year, month and day with subtotals.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT CAST(year(date_vente) AS INTEGER) AS annee, CAST(month(date_vente) AS INTEGER) AS mois,
       CAST(day(date_vente) AS INTEGER) AS jour,
       CAST(3 - grouping(year(date_vente)) - grouping(month(date_vente)) - grouping(day(date_vente)) AS INTEGER) AS niveau,
       count(*) AS nb_ventes, CAST(sum(montant_total) AS DECIMAL(28,2)) AS ca_total
FROM silver WHERE date_vente IS NOT NULL
GROUP BY ROLLUP (year(date_vente), month(date_vente), day(date_vente))
