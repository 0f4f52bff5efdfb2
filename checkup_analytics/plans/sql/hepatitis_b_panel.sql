-- Hepatitis B five-marker panel flag per visit group.
SELECT vid, system, classify, is_special, period, CASE WHEN bit_or((CASE WHEN results_discrete = '2' THEN (CASE regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') WHEN '乙肝表面抗原' THEN 16 WHEN '乙肝表面抗体' THEN 8 WHEN '乙肝e抗原' THEN 4 WHEN '乙肝e抗体' THEN 2 WHEN '乙肝核心抗体' THEN 1 ELSE 0 END) ELSE 0 END)) IN (1, 3, 4, 5, 7, 8, 11, 12, 13, 16, 17, 18, 19, 20, 21, 23, 24, 25, 26, 27, 29) THEN 1 ELSE 0 END AS eval_result
FROM lab_results WHERE classify = '乙肝' AND is_special = 1 AND clean_status = '0'
GROUP BY vid, system, classify, is_special, period
