-- Customer visits per label, those followed by another visit, and those followed by one with the label.
WITH diagnosis AS (
{diagnosis_fact}
),
v AS (SELECT cid, vid, lead(vid) OVER (PARTITION BY cid ORDER BY min(yysj), vid) AS next_vid FROM bookings WHERE yysj IS NOT NULL GROUP BY cid, vid),
d AS (SELECT DISTINCT vid, diagnose_name FROM diagnosis),
c AS (SELECT d.diagnose_name, v.next_vid, EXISTS (SELECT 1 FROM d n WHERE n.vid = v.next_vid AND n.diagnose_name = d.diagnose_name) AS again FROM v JOIN d ON d.vid = v.vid)
SELECT diagnose_name, count(*) AS n_carried, count(next_vid) AS n_followed, count(*) FILTER (again) AS n_persisted,
  CASE WHEN count(next_vid) > 0 THEN count(*) FILTER (again) / count(next_vid) END AS persistence_rate
FROM c GROUP BY 1
