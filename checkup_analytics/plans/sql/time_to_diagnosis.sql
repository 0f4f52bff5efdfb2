-- Share of customers still free of each diagnosis after so many days.
WITH diagnosis AS (
{diagnosis_fact}
),
a AS (SELECT cid, vid, min(yysj) AS booked FROM bookings WHERE yysj IS NOT NULL GROUP BY cid, vid),
v AS (SELECT *, TRY_CAST(substr(booked, 1, 10) AS DATE) AS day, row_number() OVER (PARTITION BY cid ORDER BY booked, vid) AS place FROM a
  WHERE TRY_CAST(substr(booked, 1, 10) AS DATE) IS NOT NULL),
d AS (SELECT DISTINCT vid, diagnose_name FROM diagnosis),
c AS (SELECT cid, min(day) AS first_day, max(day) AS last_day FROM v GROUP BY cid),
e AS (SELECT v.cid, d.diagnose_name, min(v.day) AS found, min(v.place) AS place FROM v JOIN d ON d.vid = v.vid GROUP BY ALL),
f AS (SELECT n.diagnose_name, coalesce(e.found, c.last_day) - c.first_day AS days, e.found IS NOT NULL AS event
  FROM c CROSS JOIN (SELECT DISTINCT diagnose_name FROM d) n LEFT JOIN e ON e.cid = c.cid AND e.diagnose_name = n.diagnose_name WHERE e.place IS NULL OR e.place > 1),
g AS (SELECT diagnose_name, days, count(*) FILTER (event) AS n_events, count(*) AS n FROM f GROUP BY diagnose_name, days),
s AS (SELECT diagnose_name, days, n_events, sum(n) OVER (PARTITION BY diagnose_name ORDER BY days DESC) AS n_at_risk FROM g)
SELECT diagnose_name, CAST(days AS INT) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_events, product(1 - n_events / n_at_risk) OVER (PARTITION BY diagnose_name ORDER BY days) AS free_share FROM s WHERE n_events > 0
