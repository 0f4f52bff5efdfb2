-- IgM antibody panel flag per visit group.
SELECT vid, system, classify, is_special, period, max((CASE WHEN results_discrete = '2' AND regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('甲肝病毒抗体IgM', '丙肝病毒抗体IgM', '戊肝病毒抗体IgM', '庚肝病毒抗体IgM', '风疹病毒抗体IgM测定', '弓形体抗体IgM测定', '巨细胞病毒IgM抗体', '单纯疱疹病毒Ⅱ型抗体IgM', '单纯疱疹病毒Ⅰ型抗体IgM') THEN 1 ELSE 0 END)) AS eval_result
FROM lab_results WHERE classify <> '乙肝' AND is_special = 1 AND clean_status = '0'
GROUP BY vid, system, classify, is_special, period
