-- Sales lines, returns and return rate per product.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
)
SELECT produit_id, count(*) FILTER (WHERE quantite > 0) AS ventes,
       count(*) FILTER (WHERE quantite < 0) AS retours,
       CAST(coalesce(sum(-quantite) FILTER (WHERE quantite < 0), 0) AS BIGINT) AS unites_retournees,
       count(*) FILTER (WHERE quantite < 0) / count(*) AS taux_retour
FROM silver WHERE produit_id IS NOT NULL AND quantite IS NOT NULL AND quantite <> 0
GROUP BY produit_id
