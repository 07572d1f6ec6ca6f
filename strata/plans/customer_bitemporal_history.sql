-- What was believed after every load about every instant at which something changed, joined into spans.
WITH observed AS (
  SELECT * FROM extraits_clients WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY load_id, client_id
    ORDER BY updated_at DESC, email ASC NULLS FIRST, ville ASC NULLS FIRST,
             segment ASC NULLS FIRST, nom ASC NULLS FIRST, prenom ASC NULLS FIRST,
             created_at ASC NULLS FIRST) = 1
), instants AS (
  SELECT DISTINCT client_id, updated_at AS t FROM observed WHERE updated_at IS NOT NULL
), loads AS (
  SELECT load_id, horodatage, row_number() OVER (ORDER BY load_id) AS k,
         lead(horodatage) OVER (ORDER BY load_id) AS suivant
  FROM chargements
), believed AS (
  SELECT l.k, l.horodatage, l.suivant, i.client_id, i.t, o.email, o.ville, o.segment
  FROM loads l CROSS JOIN instants i
  JOIN observed o ON o.client_id = i.client_id AND o.load_id <= l.load_id AND o.updated_at <= i.t
  QUALIFY row_number() OVER (PARTITION BY l.k, i.client_id, i.t ORDER BY o.load_id DESC) = 1
), starts AS (
  SELECT * FROM believed
  WINDOW w AS (PARTITION BY k, client_id ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
       OR ville IS DISTINCT FROM lag(ville) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
), spans AS (
  SELECT *, lead(t) OVER (PARTITION BY k, client_id ORDER BY t) AS fin FROM starts
), series AS (
  SELECT *, k - row_number() OVER (PARTITION BY client_id, email, ville, segment, t, fin ORDER BY k) AS serie
  FROM spans
)
SELECT client_id, email, ville, segment, t AS valide_du, fin AS valide_au,
       min(horodatage) AS connu_du, CASE WHEN bool_or(suivant IS NULL) THEN NULL ELSE max(suivant) END AS connu_au
FROM series GROUP BY client_id, email, ville, segment, t, fin, serie
