-- Monthly revenue, one column per year.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT CAST(m.mois AS INTEGER) AS mois,
       CAST(sum(montant_total) FILTER (WHERE year(date_vente) = 2023) AS DECIMAL(28,2)) AS ca_2023,
       CAST(sum(montant_total) FILTER (WHERE year(date_vente) = 2024) AS DECIMAL(28,2)) AS ca_2024,
       CAST(sum(montant_total) FILTER (WHERE year(date_vente) = 2025) AS DECIMAL(28,2)) AS ca_2025
FROM range(1, 13) m(mois) LEFT JOIN silver s ON month(s.date_vente) = m.mois
GROUP BY m.mois
