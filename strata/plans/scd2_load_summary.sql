-- New, changed and unchanged customers and keyless rows per load.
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
  FROM deduped WINDOW w AS (PARTITION BY client_id ORDER BY load_id)
), per_load AS (
  SELECT load_id,
         count(*) FILTER (WHERE prev_load IS NULL) AS nouveaux,
         count(*) FILTER (WHERE prev_load IS NOT NULL AND (email IS DISTINCT FROM prev_email
             OR ville IS DISTINCT FROM prev_ville OR segment IS DISTINCT FROM prev_segment)) AS modifies,
         count(*) FILTER (WHERE prev_load IS NOT NULL AND email IS NOT DISTINCT FROM prev_email
             AND ville IS NOT DISTINCT FROM prev_ville AND segment IS NOT DISTINCT FROM prev_segment) AS inchanges
  FROM compared GROUP BY load_id
), keyless AS (
  SELECT load_id, count(*) FILTER (WHERE client_id IS NULL) AS rejetes FROM extraits_clients GROUP BY load_id
)
SELECT c.load_id, coalesce(p.nouveaux, 0) AS nouveaux, coalesce(p.modifies, 0) AS modifies,
       coalesce(p.inchanges, 0) AS inchanges, coalesce(k.rejetes, 0) AS rejetes
FROM chargements c LEFT JOIN per_load p USING (load_id) LEFT JOIN keyless k USING (load_id)
