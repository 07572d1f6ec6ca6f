-- First 20 sales in key order.
SELECT * FROM ventes_brutes ORDER BY vente_id, created_at, recu_le LIMIT 20
