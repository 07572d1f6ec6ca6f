-- Running revenue since the start and since the first of the year.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), daily AS (
  SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
         coalesce(sum(montant_total), 0) AS ca_total
  FROM silver WHERE date_vente IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily
), filled AS (
  SELECT d.date, CAST(coalesce(x.nb_ventes, 0) AS BIGINT) AS nb_ventes,
         CAST(coalesce(x.ca_total, 0) AS DECIMAL(28,2)) AS ca_total
  FROM days d LEFT JOIN daily x USING (date)
)
SELECT date, CAST(sum(ca_total) OVER (ORDER BY date) AS DECIMAL(38,2)) AS ca_cumule,
       CAST(sum(ca_total) OVER (PARTITION BY year(date) ORDER BY date) AS DECIMAL(38,2)) AS ca_annee
FROM filled
