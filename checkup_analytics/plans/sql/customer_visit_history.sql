-- Visits, booking span and diagnosis rows per customer.
WITH diagnosis AS (
{diagnosis_fact}
),
s AS (SELECT cid, count(DISTINCT vid) AS n_visits, min(yysj) AS first_booking, max(yysj) AS last_booking FROM bookings GROUP BY cid),
n AS (SELECT l.cid, count(*) AS n FROM (SELECT DISTINCT vid, cid FROM bookings) l JOIN diagnosis d ON d.vid = l.vid GROUP BY l.cid)
SELECT s.cid, s.n_visits, s.first_booking, s.last_booking, CAST(coalesce(n.n, 0) AS BIGINT) AS n_diagnoses FROM s LEFT JOIN n ON n.cid = s.cid
