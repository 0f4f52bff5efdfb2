-- All seven diagnosis families as one bag.
SELECT * FROM (
WITH g AS (SELECT vid, period, item_name_comm AS item, max(results) AS reading FROM exam_results WHERE item_name_comm IN ('收缩压', '舒张压') AND results IS NOT NULL GROUP BY vid, period, item_name_comm),
p AS (SELECT x.vid, x.period, x.reading AS x, y.reading AS y FROM g x JOIN g y ON x.vid = y.vid WHERE x.item = '收缩压' AND y.item = '舒张压'),
n AS (SELECT vid, period, (CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS s, (CASE WHEN regexp_full_match(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS d FROM p),
l AS (SELECT vid, period, CASE WHEN s >= 140 AND d < 90 THEN '单纯收缩期高血压'
  WHEN s BETWEEN 140 AND 159 OR d BETWEEN 90 AND 99 THEN '1级高血压（轻度）'
  WHEN s BETWEEN 160 AND 179 OR d BETWEEN 100 AND 109 THEN '2级高血压（中度）'
  WHEN s >= 180 OR d >= 110 THEN '3级高血压（重度）'
  WHEN s >= 140 OR d >= 90 THEN '高血压'
  WHEN s BETWEEN 91 AND 140 OR d BETWEEN 61 AND 90 THEN '血压正常'
  WHEN s <= 90 OR d <= 60 THEN '低血压' END AS diagnose_name FROM n)
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 3 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l WHERE diagnose_name IS NOT NULL) r
LEFT JOIN (SELECT * FROM diagnose_dict WHERE dist = 'check') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
WITH g AS (SELECT vid, period, item_name_comm AS item, max(results) AS reading FROM exam_results WHERE item_name_comm IN ('体重', '身高') AND results IS NOT NULL GROUP BY vid, period, item_name_comm),
p AS (SELECT x.vid, x.period, x.reading AS x, y.reading AS y FROM g x JOIN g y ON x.vid = y.vid WHERE x.item = '体重' AND y.item = '身高'),
n AS (SELECT vid, period, (CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS w, (((CASE WHEN regexp_full_match(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) * (CASE WHEN regexp_full_match(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END)) * 0.01) * 0.01 AS dv FROM p),
b AS (SELECT vid, period, CASE WHEN dv <> 0 THEN w / dv END AS bmi FROM n),
l AS (SELECT vid, period, CASE WHEN bmi < 18.5 THEN '偏瘦' WHEN bmi >= 18.5 AND bmi <= 23.9 THEN '标准身型'
  WHEN bmi >= 24 AND bmi <= 27.9 THEN '超重' ELSE '肥胖' END AS diagnose_name FROM b)
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 3 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
LEFT JOIN (SELECT * FROM diagnose_dict WHERE dist = 'check') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
WITH x AS (SELECT vid, period, normal_h, max(results) AS x FROM lab_results WHERE items_name_comm = '前列腺特异性抗原' AND results IS NOT NULL GROUP BY vid, period, normal_h),
y AS (SELECT vid, period, max(results) AS y FROM lab_results WHERE items_name_comm = '游离前列腺特异性抗原（F-PSA）/前列腺特异性抗原（PSA）' GROUP BY vid, period),
l AS (SELECT x.vid, x.period, '前列腺肿瘤标志物检测异常' AS diagnose_name FROM x JOIN y ON x.vid = y.vid
  WHERE (CASE WHEN regexp_full_match(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 10 OR (x.x >= x.normal_h AND (CASE WHEN regexp_full_match(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 10 AND (CASE WHEN regexp_full_match(regexp_replace(y.y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y.y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NOT NULL))
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
LEFT JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test' AND type = '特殊') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 1 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT vid, period, diagnose_result_comm AS diagnose_name FROM findings) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'origin') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
WITH l AS (SELECT lr.vid, lr.period, c.diagnose_small AS diagnose_name
  FROM lab_results lr JOIN test_category c ON lr.small_category = c.small_category AND c.type <> '特殊'
  GROUP BY lr.vid, lr.period, lr.small_category, c.diagnose_small HAVING max(lr.results_discrete) = '2')
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
WITH items AS (SELECT DISTINCT lr.vid, lr.period, lr.items_name_comm AS name, lr.results_discrete FROM lab_results lr
  WHERE lr.items_name_comm IN (SELECT code FROM code_dict WHERE kind = 'test_item')),
sig AS (SELECT i.vid, i.period, b.diagnose_name,
  string_agg(i.name, ',' ORDER BY b.group_id, b.sort DESC, i.name, i.results_discrete) AS item_names,
  coalesce(string_agg(i.results_discrete, ',' ORDER BY b.group_id, b.sort DESC, i.name, i.results_discrete), '') AS result
  FROM items i JOIN basis_group b ON b.basic = i.name AND b.is_combination = 1 GROUP BY i.vid, i.period, b.diagnose_name),
l AS (SELECT s.vid, s.period, s.diagnose_name FROM sig s JOIN judgements j
  ON j.diagnose_name = s.diagnose_name AND j.item_names = s.item_names AND j.result = s.result)
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test') d ON d.name = r.diagnose_name
)
UNION ALL
SELECT * FROM (
WITH items AS (SELECT DISTINCT lr.vid, lr.period, lr.items_name_comm AS name, lr.results_discrete FROM lab_results lr
  WHERE lr.items_name_comm IN (SELECT code FROM code_dict WHERE kind = 'test_item')),
sig AS (SELECT i.vid, i.period, b.diagnose_name,
  string_agg(i.name, ',' ORDER BY b.group_id, b.sort DESC, i.name, i.results_discrete) AS item_names,
  coalesce(string_agg(i.results_discrete, ',' ORDER BY b.group_id, b.sort DESC, i.name, i.results_discrete), '') AS result
  FROM items i JOIN basis_group b ON b.basic = i.name AND b.is_combination = 0 GROUP BY i.vid, i.period, b.diagnose_name),
l AS (SELECT s.vid, s.period, s.diagnose_name FROM sig s JOIN judgements j
  ON j.diagnose_name = s.diagnose_name AND j.item_names = s.item_names AND j.result = s.result)
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test') d ON d.name = r.diagnose_name
)
