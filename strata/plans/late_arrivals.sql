-- Feed rows per sale day arriving more than 24 hours after the day ended.
WITH r AS (
  SELECT CAST(date_vente AS DATE) AS date,
         epoch_us(recu_le) - epoch_us(CAST(CAST(date_vente AS DATE) + 1 AS TIMESTAMP)) AS delay
  FROM ventes_brutes WHERE date_vente IS NOT NULL
)
SELECT date, count(*) AS lignes, count(*) FILTER (WHERE delay > 86400000000) AS en_retard,
       CAST(max(floor(delay / 3600000000)) FILTER (WHERE delay > 86400000000) AS BIGINT) AS retard_max_heures
FROM r GROUP BY date
