-- Diagnosis rows and visits per month and label.
WITH diagnosis AS (
{diagnosis_fact}
),
x AS (SELECT (CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}') THEN substr(period, 1, 4) || substr(period, 6, 2) END) AS month, diagnose_name, vid FROM diagnosis)
SELECT month, diagnose_name, count(*) AS n_rows, count(DISTINCT vid) AS n_visits FROM x GROUP BY month, diagnose_name
