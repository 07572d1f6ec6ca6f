-- Customer keys grouped through shared e-mail addresses (transitively).
WITH RECURSIVE links AS (
  SELECT DISTINCT client_id, nullif(lower(trim(email, ' ')), '') AS adresse
  FROM extraits_clients WHERE client_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.client_id AS src, b.client_id AS dst
  FROM links a JOIN links b ON a.adresse = b.adresse
  UNION SELECT DISTINCT client_id, client_id FROM links
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), groups AS (SELECT src AS client_id, min(dst) AS groupe FROM reach GROUP BY src)
SELECT client_id, groupe, count(*) OVER (PARTITION BY groupe) AS taille FROM groups
