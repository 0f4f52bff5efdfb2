-- Blood-pressure grade per paired systolic and diastolic reading.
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
