-- Visits whose readings span more than one period.
WITH p AS (SELECT vid, period FROM lab_results UNION SELECT vid, period FROM exam_results)
SELECT vid, count(period) AS n_periods, min(period) AS first_period, max(period) AS last_period FROM p GROUP BY vid HAVING count(period) > 1
