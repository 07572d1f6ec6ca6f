-- Load 9 customers already in the dimension: changed, and the first changed attribute.
WITH deduped AS (
  SELECT e.*, c.date_effet
  FROM extraits_clients e JOIN chargements c USING (load_id)
  WHERE e.client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.load_id, e.client_id
    ORDER BY e.updated_at DESC, e.email ASC NULLS FIRST, e.ville ASC NULLS FIRST,
             e.segment ASC NULLS FIRST, e.nom ASC NULLS FIRST, e.prenom ASC NULLS FIRST,
             e.created_at ASC NULLS FIRST) = 1
), compared AS (
  SELECT *, lag(load_id) OVER w AS prev_load,
         lag(email) OVER w AS prev_email, lag(ville) OVER w AS prev_ville,
         lag(segment) OVER w AS prev_segment
  FROM deduped WHERE load_id <= 9 WINDOW w AS (PARTITION BY client_id ORDER BY load_id)
)
SELECT client_id,
       (email IS DISTINCT FROM prev_email OR ville IS DISTINCT FROM prev_ville
        OR segment IS DISTINCT FROM prev_segment) AS change,
       CASE WHEN email IS DISTINCT FROM prev_email THEN 'email'
            WHEN ville IS DISTINCT FROM prev_ville THEN 'ville'
            WHEN segment IS DISTINCT FROM prev_segment THEN 'segment' END AS raison
FROM compared WHERE load_id = 9 AND prev_load IS NOT NULL
