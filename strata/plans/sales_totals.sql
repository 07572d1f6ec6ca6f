-- Totals over the Gold daily table: unweighted mean of daily means, weighted mean.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), daily AS (
  SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
         sum(montant_total) AS ca_total, count(montant_total) AS n,
         CAST(sum(montant_total) * 100 AS HUGEINT) AS cents
  FROM silver GROUP BY 1
), rounded AS (
  SELECT *, CASE WHEN n > 0 THEN CAST(
           CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS panier_moyen
  FROM daily
)
SELECT CAST(sum(nb_ventes) AS BIGINT) AS total_ventes,
       CAST(sum(ca_total) AS DECIMAL(38,2)) AS ca_global,
       CAST(avg(panier_moyen) AS DOUBLE) AS panier_moyen_global,
       CAST(sum(ca_total) AS DOUBLE) / sum(n) AS panier_moyen_pondere
FROM rounded
