-- Daily figures as of every load beside those as of the load before, both built from the whole feed.
WITH loads AS (
  SELECT load_id, horodatage, lag(load_id) OVER (ORDER BY load_id) AS avant FROM chargements
), silver AS (
  SELECT l.load_id, l.avant, v.vente_id, CAST(v.date_vente AS DATE) AS date, v.montant_total
  FROM loads l JOIN ventes_brutes v ON v.recu_le <= l.horodatage
  QUALIFY row_number() OVER (PARTITION BY l.load_id, v.vente_id ORDER BY v.created_at DESC, v.recu_le ASC) = 1
), gold AS (
  SELECT load_id, date, count(*) AS nb, sum(montant_total) AS ca FROM silver GROUP BY ALL
), nouvelles AS (
  SELECT s.load_id, s.date, count(*) AS nb, coalesce(sum(s.montant_total), 0) AS ca
  FROM silver s LEFT JOIN silver p ON p.load_id = s.avant AND p.vente_id = s.vente_id
  WHERE p.vente_id IS NULL GROUP BY ALL
)
SELECT l.load_id, b.date, b.nb AS nb_avant, coalesce(a.nb, 0) AS nb_apres,
       CAST(b.ca AS DECIMAL(28,2)) AS ca_avant, CAST(a.ca AS DECIMAL(28,2)) AS ca_apres,
       coalesce(n.nb, 0) AS ventes_nouvelles, CAST(coalesce(n.ca, 0) AS DECIMAL(28,2)) AS ca_nouvelles
FROM loads l JOIN gold b ON b.load_id = l.avant
LEFT JOIN gold a ON a.load_id = l.load_id AND a.date IS NOT DISTINCT FROM b.date
LEFT JOIN nouvelles n ON n.load_id = l.load_id AND n.date IS NOT DISTINCT FROM b.date
WHERE b.nb <> coalesce(a.nb, 0) OR b.ca IS DISTINCT FROM a.ca
