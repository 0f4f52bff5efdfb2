-- Any high or low routine result per visit and class.
SELECT vid, classify, max(CASE WHEN results_discrete IN ('2', '-2') THEN 1 ELSE 0 END) AS result
FROM lab_results WHERE is_special = 0 AND clean_status = '0' GROUP BY vid, classify
