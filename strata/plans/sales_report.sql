-- The sales report stamped 2026-01-02 06:00: totals, rounded mean baskets, five best days.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), daily AS (
  SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
         sum(montant_total) AS ca_total,
         CAST(sum(montant_total) * 100 AS HUGEINT) AS cents,
         count(montant_total) AS n
  FROM silver GROUP BY 1
), gold AS (
  SELECT date, nb_ventes, CAST(ca_total AS DECIMAL(28,2)) AS ca_total, n,
         CASE WHEN n > 0 THEN CAST(
           CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS panier_moyen
  FROM daily
), best AS (
  SELECT list(date ORDER BY ca_total DESC, date) AS top_jours FROM (
    SELECT date, ca_total FROM gold WHERE date IS NOT NULL AND ca_total IS NOT NULL
    ORDER BY ca_total DESC, date LIMIT 5)
)
SELECT '2026-01-02 06:00' AS rapport_le, CAST(sum(nb_ventes) AS BIGINT) AS total_ventes,
       CAST(sum(ca_total) AS DECIMAL(38,2)) AS ca_global,
       CAST(round_even(avg(panier_moyen), 2) AS DECIMAL(38,2)) AS panier_moyen_global,
       CAST(round_even(sum(ca_total) / sum(n), 2) AS DECIMAL(38,2)) AS panier_moyen_pondere,
       coalesce((SELECT top_jours FROM best), []) AS top_jours
FROM gold
