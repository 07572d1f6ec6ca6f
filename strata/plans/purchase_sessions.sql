-- Shopping sessions split by more than 30 minutes without a sale.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), ordered AS (
  SELECT client_id, date_vente, montant_total,
         lag(date_vente) OVER (PARTITION BY client_id ORDER BY date_vente) AS prev
  FROM silver WHERE client_id IS NOT NULL AND date_vente IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_vente > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY client_id ORDER BY date_vente ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered
)
SELECT client_id, min(date_vente) AS debut, max(date_vente) AS fin, count(*) AS nb_ventes,
       CAST(sum(montant_total) AS DECIMAL(28,2)) AS ca_total
FROM numbered GROUP BY client_id, s
