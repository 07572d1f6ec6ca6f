-- Rows of each vault table after load 10, those that load 10 added, and rows whose keys no hub holds.
WITH instants AS (
  SELECT max(horodatage) FILTER (load_id = 10) AS fin, max(horodatage) FILTER (load_id = 9) AS avant FROM chargements
), ventes AS (
  SELECT v.*, recu_le > avant AS nouvelle FROM ventes_brutes v, instants WHERE recu_le <= fin
), extraits AS (
  SELECT * FROM extraits_clients JOIN chargements USING (load_id) WHERE load_id <= 10 AND client_id IS NOT NULL
), hub_client AS (
  SELECT client_id, min(load_id) = 10 AS nouvelle FROM extraits GROUP BY client_id
), hub_produit AS (
  SELECT produit_id, bool_and(nouvelle) AS nouvelle FROM (
    SELECT produit_id, false AS nouvelle FROM catalogue_produits
    UNION ALL SELECT produit_id, nouvelle FROM ventes WHERE produit_id IS NOT NULL) GROUP BY produit_id
), hub_vente AS (
  SELECT vente_id, bool_and(nouvelle) AS nouvelle FROM ventes GROUP BY vente_id
), link_vente AS (
  SELECT vente_id, client_id, produit_id, bool_and(nouvelle) AS nouvelle FROM ventes
  WHERE client_id IS NOT NULL AND produit_id IS NOT NULL GROUP BY ALL
), sat_vente AS (
  SELECT vente_id, created_at, bool_and(nouvelle) AS nouvelle FROM ventes GROUP BY ALL
), deduped AS (
  SELECT load_id, client_id, {'a': nom, 'b': prenom, 'c': email, 'd': ville, 'e': segment} AS etat FROM extraits
  QUALIFY row_number() OVER (
    PARTITION BY load_id, client_id
    ORDER BY updated_at DESC, email NULLS FIRST, ville NULLS FIRST, segment NULLS FIRST, nom NULLS FIRST,
             prenom NULLS FIRST, extraits.created_at NULLS FIRST) = 1
), sat_client AS (
  SELECT load_id = 10 AS nouvelle FROM deduped
  QUALIFY etat IS DISTINCT FROM lag(etat) OVER (PARTITION BY client_id ORDER BY load_id)
)
SELECT 'hub_client' AS table_name, count(*) AS lignes, count(*) FILTER (nouvelle) AS ajouts, 0::BIGINT AS orphelins FROM hub_client
UNION ALL SELECT 'hub_produit', count(*), count(*) FILTER (nouvelle), 0 FROM hub_produit
UNION ALL SELECT 'hub_vente', count(*), count(*) FILTER (nouvelle), 0 FROM hub_vente
UNION ALL SELECT 'link_vente', count(*), count(*) FILTER (nouvelle),
  count(*) FILTER (client_id NOT IN (SELECT client_id FROM hub_client)) FROM link_vente
UNION ALL SELECT 'sat_client', count(*), count(*) FILTER (nouvelle), 0 FROM sat_client
UNION ALL SELECT 'sat_vente', count(*), count(*) FILTER (nouvelle), 0 FROM sat_vente
