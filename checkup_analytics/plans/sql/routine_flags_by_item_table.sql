-- Any high or low result per visit and routine class of the reading's category.
WITH i AS (SELECT DISTINCT small_category, classify FROM lab_results WHERE small_category IS NOT NULL AND classify IS NOT NULL AND is_special = 0)
SELECT l.vid, i.classify, max(CASE WHEN l.results_discrete IN ('2', '-2') THEN 1 ELSE 0 END) AS result
FROM lab_results l JOIN i ON i.small_category = l.small_category WHERE l.clean_status = '0' GROUP BY 1, 2
