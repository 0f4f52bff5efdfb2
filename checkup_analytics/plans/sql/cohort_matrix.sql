-- Cohort indicator matrix of classified findings.
WITH c AS (SELECT f.vid, k.first_level_classify, k.severity FROM (SELECT vid, unnest(string_split_regex(diagnose_result_comm, '[,，]')) AS tok FROM findings) f
  LEFT JOIN diagnose_classify k ON k.diagnose = f.tok WHERE f.vid IN (SELECT vid FROM cohort))
SELECT vid,
  max(CASE WHEN first_level_classify = 'BI-RADS评分' AND severity IN (0, 1) THEN 1 ELSE 0 END) AS "BI-RADS评分01",
  max(CASE WHEN first_level_classify = 'BI-RADS评分' AND severity IN (2, 3) THEN 1 ELSE 0 END) AS "BI-RADS评分23",
  max(CASE WHEN first_level_classify = 'BI-RADS评分' AND severity IN (4, 5) THEN 1 ELSE 0 END) AS "BI-RADS评分45",
  max(CASE WHEN first_level_classify = '鼻骨改变' AND severity IN (0, 1) THEN 1 ELSE 0 END) AS "鼻骨改变01"
FROM c GROUP BY vid
