-- Recency, frequency, monetary value and quintile scores per customer.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), per_client AS (
  SELECT client_id, CAST(max(date_vente) AS DATE) AS derniere_vente, count(*) AS frequence,
         CAST(coalesce(sum(montant_total), 0) AS DECIMAL(28,2)) AS montant
  FROM silver WHERE client_id IS NOT NULL AND date_vente IS NOT NULL GROUP BY 1
), n AS (SELECT count(*) AS n FROM per_client)
SELECT client_id, derniere_vente, CAST(DATE '2026-01-01' - derniere_vente AS INTEGER) AS recence_jours,
       frequence, montant,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY DATE '2026-01-01' - derniere_vente DESC, client_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequence, client_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY montant, client_id) - 1) / n) AS INTEGER) AS m_score
FROM per_client, n
