-- Monthly retention of first-purchase-month cohorts.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), active AS (
  SELECT DISTINCT client_id, date_trunc('month', date_vente) AS mois FROM silver
  WHERE client_id IS NOT NULL AND date_vente IS NOT NULL
), first AS (SELECT client_id, min(mois) AS cohorte FROM active GROUP BY 1
), sizes AS (SELECT cohorte, count(*) AS taille FROM first GROUP BY 1)
SELECT strftime(f.cohorte, '%Y-%m') AS cohorte,
       CAST(date_diff('month', f.cohorte, a.mois) AS INTEGER) AS mois_ecoules,
       s.taille, count(*) AS actifs, count(*) / s.taille AS taux
FROM active a JOIN first f USING (client_id) JOIN sizes s ON s.cohorte = f.cohorte
GROUP BY f.cohorte, a.mois, s.taille
