-- IgM panel over June 2016, grouped without the period.
SELECT vid, system, classify, is_special, max((CASE WHEN results_discrete = '2' AND regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('甲肝病毒抗体IgM', '丙肝病毒抗体IgM', '戊肝病毒抗体IgM', '庚肝病毒抗体IgM', '风疹病毒抗体IgM测定', '弓形体抗体IgM测定', '巨细胞病毒IgM抗体', '单纯疱疹病毒Ⅱ型抗体IgM', '单纯疱疹病毒Ⅰ型抗体IgM') THEN 1 ELSE 0 END)) AS eval_result
FROM lab_results WHERE (CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}') THEN substr(period, 1, 4) || substr(period, 6, 2) END) = '201606' AND classify <> '乙肝' AND is_special = 1 AND clean_status = '0'
GROUP BY vid, system, classify, is_special
