-- The five days with the highest revenue, earlier date first on ties.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), daily AS (
  SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
         CAST(sum(montant_total) AS DECIMAL(28,2)) AS ca_total,
         count(montant_total) AS n,
         CAST(sum(montant_total) * 100 AS HUGEINT) AS cents
  FROM silver GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ca_total DESC, date) AS INTEGER) AS rang,
       date, nb_ventes, ca_total,
       CAST(CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS panier_moyen
FROM daily
WHERE date IS NOT NULL AND ca_total IS NOT NULL
ORDER BY ca_total DESC, date
LIMIT 5
