WITH ventes AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC NULLS LAST, recu_le NULLS LAST) = 1
), acheteurs AS (
  SELECT DISTINCT produit_id, client_id FROM ventes
  WHERE produit_id IS NOT NULL AND client_id <> 1
), tailles AS (
  SELECT produit_id, count(*) AS n FROM acheteurs GROUP BY produit_id
), paires AS (
  SELECT a.produit_id, b.produit_id AS produit_associe, count(*) AS communs
  FROM acheteurs a JOIN acheteurs b ON a.client_id = b.client_id AND a.produit_id <> b.produit_id
  GROUP BY ALL
), notes AS (
  SELECT p.*, communs / (t.n + u.n - communs)::DOUBLE AS similarite
  FROM paires p JOIN tailles t USING (produit_id) JOIN tailles u ON u.produit_id = p.produit_associe
)
SELECT produit_id,
       row_number() OVER (PARTITION BY produit_id ORDER BY similarite DESC, produit_associe)::INTEGER AS rang,
       produit_associe, communs, similarite
FROM notes QUALIFY rang <= 5
