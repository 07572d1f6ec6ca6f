-- Rows copied into Bronze for load 10, per source table.
SELECT 'clients_source' AS source_table, 'clients' AS bronze_table, CAST(10 AS INTEGER) AS load_id,
       count(*) AS lignes FROM extraits_clients WHERE load_id = 10
UNION ALL
SELECT 'produits_source', 'produits', 10, count(*) FROM catalogue_produits
UNION ALL
SELECT 'ventes_source', 'ventes', 10, count(*) FROM ventes_brutes WHERE recu_le <= (SELECT horodatage FROM chargements WHERE load_id = 10)
