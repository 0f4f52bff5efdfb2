-- Readings and findings whose visit has no booking.
SELECT 'raw_results' AS source, vid, count(*) AS n_rows FROM raw_results WHERE vid NOT IN (SELECT vid FROM bookings WHERE vid IS NOT NULL) OR vid IS NULL GROUP BY vid
UNION ALL
SELECT 'lab_results' AS source, vid, count(*) AS n_rows FROM lab_results WHERE vid NOT IN (SELECT vid FROM bookings WHERE vid IS NOT NULL) OR vid IS NULL GROUP BY vid
UNION ALL
SELECT 'exam_results' AS source, vid, count(*) AS n_rows FROM exam_results WHERE vid NOT IN (SELECT vid FROM bookings WHERE vid IS NOT NULL) OR vid IS NULL GROUP BY vid
UNION ALL
SELECT 'findings' AS source, vid, count(*) AS n_rows FROM findings WHERE vid NOT IN (SELECT vid FROM bookings WHERE vid IS NOT NULL) OR vid IS NULL GROUP BY vid
