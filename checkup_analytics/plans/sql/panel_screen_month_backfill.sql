-- Special-panel pattern screen per month, November 2017 to February 2018.
SELECT (CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}') THEN substr(period, 1, 4) || substr(period, 6, 2) END) AS month, vid, system, classify, CASE WHEN bit_or((CASE WHEN results_discrete = '2' THEN (CASE regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') WHEN '乙肝表面抗原' THEN 16 WHEN '乙肝表面抗体' THEN 8 WHEN '乙肝e抗原' THEN 4 WHEN '乙肝e抗体' THEN 2 WHEN '乙肝核心抗体' THEN 1 ELSE 0 END) ELSE 0 END)) IN (1, 3, 4, 5, 7, 8, 11, 12, 13, 16, 17, 18, 19, 20, 21, 23, 24, 25, 26, 27, 29) THEN 1 ELSE 0 END AS eval_result
FROM lab_results WHERE (CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}') THEN substr(period, 1, 4) || substr(period, 6, 2) END) BETWEEN '201711' AND '201802' AND is_special = 1 AND clean_status = '0'
GROUP BY 1, vid, system, classify
