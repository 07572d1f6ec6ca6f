-- Sales priced over 20 times their product's median unit price.
WITH silver AS (
  SELECT * FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le) = 1
), judged AS (
  SELECT vente_id, produit_id, quantite, montant_total,
         -- Cents, rounded half up in whole numbers.
         CAST((2 * CAST(abs(montant_total) * 100 AS HUGEINT) + abs(quantite)) // (2 * abs(quantite)) AS HUGEINT) AS cents
  FROM silver WHERE produit_id IS NOT NULL AND quantite <> 0 AND montant_total <> 0
), medians AS (
  SELECT produit_id, cents FROM judged
  QUALIFY row_number() OVER (PARTITION BY produit_id ORDER BY cents)
          = (count(*) OVER (PARTITION BY produit_id) + 1) // 2
          AND count(*) OVER (PARTITION BY produit_id) > 1
)
SELECT vente_id, produit_id, quantite, montant_total,
       CAST(CAST(m.cents AS DECIMAL(36,0)) / 100 AS DECIMAL(18,2)) AS prix_median
FROM judged JOIN medians m USING (produit_id)
WHERE CAST(abs(montant_total) * 100 AS HUGEINT) > 20 * abs(quantite) * m.cents
