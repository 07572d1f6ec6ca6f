-- Every column of the five source tables with its type, rows and NULLs.
SELECT 'ventes_brutes' AS table_name, 'vente_id' AS column_name, 1 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'vente_id') AS data_type, count(*) AS row_count, count(*) - count(vente_id) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'client_id' AS column_name, 2 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'client_id') AS data_type, count(*) AS row_count, count(*) - count(client_id) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'produit_id' AS column_name, 3 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'produit_id') AS data_type, count(*) AS row_count, count(*) - count(produit_id) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'date_vente' AS column_name, 4 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'date_vente') AS data_type, count(*) AS row_count, count(*) - count(date_vente) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'quantite' AS column_name, 5 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'quantite') AS data_type, count(*) AS row_count, count(*) - count(quantite) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'montant_total' AS column_name, 6 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'montant_total') AS data_type, count(*) AS row_count, count(*) - count(montant_total) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'created_at' AS column_name, 7 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'created_at') AS data_type, count(*) AS row_count, count(*) - count(created_at) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'ventes_brutes' AS table_name, 'recu_le' AS column_name, 8 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'ventes_brutes' AND column_name = 'recu_le') AS data_type, count(*) AS row_count, count(*) - count(recu_le) AS null_count FROM ventes_brutes
UNION ALL
SELECT 'extraits_clients' AS table_name, 'load_id' AS column_name, 1 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'load_id') AS data_type, count(*) AS row_count, count(*) - count(load_id) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'client_id' AS column_name, 2 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'client_id') AS data_type, count(*) AS row_count, count(*) - count(client_id) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'nom' AS column_name, 3 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'nom') AS data_type, count(*) AS row_count, count(*) - count(nom) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'prenom' AS column_name, 4 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'prenom') AS data_type, count(*) AS row_count, count(*) - count(prenom) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'email' AS column_name, 5 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'email') AS data_type, count(*) AS row_count, count(*) - count(email) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'ville' AS column_name, 6 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'ville') AS data_type, count(*) AS row_count, count(*) - count(ville) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'segment' AS column_name, 7 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'segment') AS data_type, count(*) AS row_count, count(*) - count(segment) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'created_at' AS column_name, 8 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'created_at') AS data_type, count(*) AS row_count, count(*) - count(created_at) AS null_count FROM extraits_clients
UNION ALL
SELECT 'extraits_clients' AS table_name, 'updated_at' AS column_name, 9 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'extraits_clients' AND column_name = 'updated_at') AS data_type, count(*) AS row_count, count(*) - count(updated_at) AS null_count FROM extraits_clients
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'produit_id' AS column_name, 1 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'produit_id') AS data_type, count(*) AS row_count, count(*) - count(produit_id) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'nom_produit' AS column_name, 2 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'nom_produit') AS data_type, count(*) AS row_count, count(*) - count(nom_produit) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'categorie' AS column_name, 3 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'categorie') AS data_type, count(*) AS row_count, count(*) - count(categorie) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'prix' AS column_name, 4 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'prix') AS data_type, count(*) AS row_count, count(*) - count(prix) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'actif' AS column_name, 5 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'actif') AS data_type, count(*) AS row_count, count(*) - count(actif) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'created_at' AS column_name, 6 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'created_at') AS data_type, count(*) AS row_count, count(*) - count(created_at) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'catalogue_produits' AS table_name, 'updated_at' AS column_name, 7 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'catalogue_produits' AND column_name = 'updated_at') AS data_type, count(*) AS row_count, count(*) - count(updated_at) AS null_count FROM catalogue_produits
UNION ALL
SELECT 'lignes_csv' AS table_name, 'fichier' AS column_name, 1 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'lignes_csv' AND column_name = 'fichier') AS data_type, count(*) AS row_count, count(*) - count(fichier) AS null_count FROM lignes_csv
UNION ALL
SELECT 'lignes_csv' AS table_name, 'num_ligne' AS column_name, 2 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'lignes_csv' AND column_name = 'num_ligne') AS data_type, count(*) AS row_count, count(*) - count(num_ligne) AS null_count FROM lignes_csv
UNION ALL
SELECT 'lignes_csv' AS table_name, 'ligne' AS column_name, 3 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'lignes_csv' AND column_name = 'ligne') AS data_type, count(*) AS row_count, count(*) - count(ligne) AS null_count FROM lignes_csv
UNION ALL
SELECT 'chargements' AS table_name, 'load_id' AS column_name, 1 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'chargements' AND column_name = 'load_id') AS data_type, count(*) AS row_count, count(*) - count(load_id) AS null_count FROM chargements
UNION ALL
SELECT 'chargements' AS table_name, 'date_effet' AS column_name, 2 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'chargements' AND column_name = 'date_effet') AS data_type, count(*) AS row_count, count(*) - count(date_effet) AS null_count FROM chargements
UNION ALL
SELECT 'chargements' AS table_name, 'horodatage' AS column_name, 3 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'chargements' AND column_name = 'horodatage') AS data_type, count(*) AS row_count, count(*) - count(horodatage) AS null_count FROM chargements
UNION ALL
SELECT 'chargements' AS table_name, 'commentaire' AS column_name, 4 AS position, (SELECT CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END FROM information_schema.columns WHERE table_name = 'chargements' AND column_name = 'commentaire') AS data_type, count(*) AS row_count, count(*) - count(commentaire) AS null_count FROM chargements
