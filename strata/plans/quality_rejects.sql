-- Silver sales failing a quality rule, with every failing rule in order.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), flagged AS (
  SELECT vente_id,
    [CASE WHEN client_id IS NULL THEN 'client_present' END,
     CASE WHEN produit_id IS NULL THEN 'produit_present' END,
     CASE WHEN date_vente IS NULL THEN 'date_presente' END,
     CASE WHEN montant_total IS NULL THEN 'montant_present' END,
     CASE WHEN quantite IS NULL THEN 'quantite_presente' END,
     CASE WHEN client_id NOT IN (SELECT client_id FROM extraits_clients WHERE client_id IS NOT NULL)
            OR client_id IS NULL THEN 'client_connu' END,
     CASE WHEN produit_id NOT IN (SELECT produit_id FROM catalogue_produits)
            OR produit_id IS NULL THEN 'produit_connu' END] AS checks
  FROM silver
)
SELECT vente_id, list_filter(checks, lambda x: x IS NOT NULL) AS raisons
FROM flagged
WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
