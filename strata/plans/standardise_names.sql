-- Every extract row: last name upper-cased, first name title-cased word by word (words split by spaces).
SELECT load_id, client_id, upper(nom) AS nom,
       CASE WHEN prenom IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(prenom, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS prenom,
       email, ville, segment, created_at, updated_at
FROM extraits_clients
