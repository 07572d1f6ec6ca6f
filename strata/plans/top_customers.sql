-- Hundred customers with the highest revenue.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), per_client AS (
  SELECT client_id, count(*) AS nb_ventes, sum(montant_total) AS ca FROM silver
  WHERE client_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ca DESC, client_id) AS INTEGER) AS rang, client_id, nb_ventes,
       CAST(ca AS DECIMAL(28,2)) AS ca_total
FROM per_client WHERE ca IS NOT NULL ORDER BY ca DESC, client_id LIMIT 100
