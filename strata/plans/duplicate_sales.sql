-- Sales with more than one feed row.
SELECT vente_id, count(*) AS copies, count(DISTINCT created_at) AS versions,
       count(DISTINCT coalesce(CAST(montant_total AS VARCHAR), 'NULL')) > 1 AS montant_change,
       min(recu_le) AS premiere_reception, max(recu_le) AS derniere_reception
FROM ventes_brutes GROUP BY vente_id HAVING count(*) > 1
