-- Customers newly diagnosed per month and label.
WITH diagnosis AS (
{diagnosis_fact}
),
c AS (SELECT DISTINCT vid, cid FROM bookings),
f AS (SELECT c.cid, d.diagnose_name, min(d.period) AS p FROM diagnosis d JOIN c ON c.vid = d.vid GROUP BY 1, 2)
SELECT (CASE WHEN regexp_matches(p, '^[0-9]{4}-[0-9]{2}') THEN substr(p, 1, 4) || substr(p, 6, 2) END) AS month, diagnose_name, count(*) AS new_customers FROM f GROUP BY 1, 2
