-- Revenue cube over category and segment at sale time.
WITH silver AS (
  SELECT vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at
  FROM ventes_brutes
  QUALIFY row_number() OVER (PARTITION BY vente_id ORDER BY created_at DESC, recu_le ASC) = 1
), deduped AS (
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
), opened AS (
  SELECT * FROM compared
  WHERE prev_load IS NULL OR email IS DISTINCT FROM prev_email
     OR ville IS DISTINCT FROM prev_ville OR segment IS DISTINCT FROM prev_segment
), versions AS (
  SELECT *, row_number() OVER w AS v, lead(date_effet) OVER w AS next_start
  FROM opened WINDOW w AS (PARTITION BY client_id ORDER BY load_id)
), history AS (
  SELECT sha256(CAST(client_id AS VARCHAR) || ':' || CAST(v AS VARCHAR)) AS client_key,
         client_id, nom, prenom, email, ville, segment,
         date_effet AS date_debut, CAST(next_start - INTERVAL 1 DAY AS DATE) AS date_fin
  FROM versions
), versioned AS (
  SELECT s.vente_id, s.client_id, s.produit_id, s.date_vente, s.montant_total,
         h.client_key, h.segment, h.ville
  FROM silver s LEFT JOIN history h
    ON s.client_id = h.client_id AND h.date_debut <= CAST(s.date_vente AS DATE)
   AND (h.date_fin IS NULL OR CAST(s.date_vente AS DATE) <= h.date_fin)
)
SELECT p.categorie, v.segment, grouping(p.categorie) = 1 AS tous_categorie,
       grouping(v.segment) = 1 AS tous_segment, count(*) AS nb_ventes,
       CAST(sum(v.montant_total) AS DECIMAL(28,2)) AS ca_total
FROM versioned v LEFT JOIN catalogue_produits p USING (produit_id)
GROUP BY CUBE (p.categorie, v.segment)
