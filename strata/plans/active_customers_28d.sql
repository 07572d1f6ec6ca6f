-- Distinct customers buying on each day or the 27 days before it.
WITH silver AS (
  SELECT client_id, CAST(date_vente AS DATE) AS jour
  FROM (SELECT * FROM ventes_brutes
        QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1)
  WHERE date_vente IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY)) AS DATE) AS date FROM silver
), visits AS (SELECT DISTINCT client_id, jour FROM silver)
SELECT d.date, count(DISTINCT v.client_id) AS clients_28j
FROM days d LEFT JOIN visits v ON v.jour BETWEEN d.date - 27 AND d.date
GROUP BY d.date
