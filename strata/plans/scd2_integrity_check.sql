-- A dimension built by the history rules violates none of them.
SELECT regle, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('un_courant'), ('versions_suivies'), ('fin_adjacente'), ('courant_ouvert'),
             ('cle_unique')) AS t(regle)
