-- Expected against found columns of the five source tables, types in Spark's SQL names.
WITH found AS (
  SELECT table_name, column_name, CASE data_type
      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', '')) END AS type_trouve
  FROM information_schema.columns WHERE table_name IN ('ventes_brutes', 'extraits_clients', 'catalogue_produits', 'lignes_csv', 'chargements')
), expected(table_name, column_name, type_attendu) AS (VALUES
  ('ventes_brutes', 'vente_id', 'bigint'),
  ('ventes_brutes', 'client_id', 'bigint'),
  ('ventes_brutes', 'produit_id', 'bigint'),
  ('ventes_brutes', 'date_vente', 'timestamp_ntz'),
  ('ventes_brutes', 'quantite', 'int'),
  ('ventes_brutes', 'montant_total', 'decimal(18,2)'),
  ('ventes_brutes', 'created_at', 'timestamp_ntz'),
  ('ventes_brutes', 'recu_le', 'timestamp'),
  ('extraits_clients', 'load_id', 'int'),
  ('extraits_clients', 'client_id', 'bigint'),
  ('extraits_clients', 'nom', 'string'),
  ('extraits_clients', 'prenom', 'string'),
  ('extraits_clients', 'email', 'string'),
  ('extraits_clients', 'ville', 'string'),
  ('extraits_clients', 'segment', 'string'),
  ('extraits_clients', 'created_at', 'timestamp_ntz'),
  ('extraits_clients', 'updated_at', 'timestamp_ntz'),
  ('catalogue_produits', 'produit_id', 'bigint'),
  ('catalogue_produits', 'nom_produit', 'string'),
  ('catalogue_produits', 'categorie', 'string'),
  ('catalogue_produits', 'prix', 'decimal(18,2)'),
  ('catalogue_produits', 'actif', 'boolean'),
  ('catalogue_produits', 'created_at', 'timestamp_ntz'),
  ('catalogue_produits', 'updated_at', 'timestamp_ntz'),
  ('lignes_csv', 'fichier', 'string'),
  ('lignes_csv', 'num_ligne', 'int'),
  ('lignes_csv', 'ligne', 'string'),
  ('chargements', 'load_id', 'int'),
  ('chargements', 'date_effet', 'date'),
  ('chargements', 'horodatage', 'timestamp'),
  ('chargements', 'commentaire', 'string')
)
SELECT coalesce(e.table_name, f.table_name) AS table_name,
       coalesce(e.column_name, f.column_name) AS column_name, e.type_attendu, f.type_trouve,
       CASE WHEN f.type_trouve IS NULL THEN 'absente' WHEN e.type_attendu IS NULL THEN 'inattendue'
            WHEN e.type_attendu = f.type_trouve THEN 'ok' ELSE 'type' END AS statut
FROM expected e FULL OUTER JOIN found f ON e.table_name = f.table_name AND e.column_name = f.column_name
