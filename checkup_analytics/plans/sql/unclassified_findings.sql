-- Finding tokens that the taxonomy does not know.
WITH t AS (SELECT vid, unnest(string_split_regex(diagnose_result_comm, '[,，]')) AS token FROM findings)
SELECT token, count(*) AS n_rows, count(DISTINCT vid) AS n_visits FROM t
WHERE token NOT IN (SELECT diagnose FROM diagnose_classify) GROUP BY token
