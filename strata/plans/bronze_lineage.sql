-- The catalogue with the lineage columns of load 10.
SELECT *, (SELECT horodatage FROM chargements WHERE load_id = 10) AS ingestion_timestamp, 'PostgreSQL' AS source_system,
       'produits_source' AS source_table
FROM catalogue_produits
