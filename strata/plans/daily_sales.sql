-- Daily sales with the mean basket as a double.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
       CAST(sum(montant_total) AS DECIMAL(28,2)) AS ca_total,
       CAST(avg(montant_total) AS DOUBLE) AS panier_moyen
FROM silver GROUP BY 1
