-- Abnormal prostate marker per visit.
WITH x AS (SELECT vid, period, normal_h, max(results) AS x FROM lab_results WHERE items_name_comm = '前列腺特异性抗原' AND results IS NOT NULL GROUP BY vid, period, normal_h),
y AS (SELECT vid, period, max(results) AS y FROM lab_results WHERE items_name_comm = '游离前列腺特异性抗原（F-PSA）/前列腺特异性抗原（PSA）' GROUP BY vid, period),
l AS (SELECT x.vid, x.period, '前列腺肿瘤标志物检测异常' AS diagnose_name FROM x JOIN y ON x.vid = y.vid
  WHERE (CASE WHEN regexp_full_match(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 10 OR (x.x >= x.normal_h AND (CASE WHEN regexp_full_match(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x.x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 10 AND (CASE WHEN regexp_full_match(regexp_replace(y.y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y.y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NOT NULL))
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
LEFT JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test' AND type = '特殊') d ON d.name = r.diagnose_name
