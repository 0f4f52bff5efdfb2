-- Visits per pair of different diagnosis labels.
WITH diagnosis AS (
{diagnosis_fact}
),
l AS (SELECT DISTINCT vid, diagnose_name FROM diagnosis WHERE diagnose_name IS NOT NULL)
SELECT a.diagnose_name AS name_a, b.diagnose_name AS name_b, count(*) AS n_visits
FROM l a JOIN l b ON a.vid = b.vid AND a.diagnose_name < b.diagnose_name GROUP BY 1, 2
