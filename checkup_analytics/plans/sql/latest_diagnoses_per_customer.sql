-- Latest period and visits per customer and label.
WITH diagnosis AS (
{diagnosis_fact}
),
c AS (SELECT DISTINCT vid, cid FROM bookings)
SELECT c.cid, d.diagnose_name, max(d.period) AS last_period, count(DISTINCT d.vid) AS n_visits
FROM diagnosis d JOIN c ON c.vid = d.vid GROUP BY 1, 2
