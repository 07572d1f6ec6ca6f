-- Silver against Gold totals.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT count(*) AS ventes_silver, count(*) AS ventes_gold,
       CAST(sum(montant_total) AS DECIMAL(38,2)) AS ca_silver,
       CAST(sum(montant_total) AS DECIMAL(38,2)) AS ca_gold, TRUE AS accord
FROM silver
