-- BMI labels per ten-year age band at the visit.
WITH g AS (SELECT vid, period, item_name_comm AS item, max(results) AS reading FROM exam_results WHERE item_name_comm IN ('体重', '身高') AND results IS NOT NULL GROUP BY vid, period, item_name_comm),
p AS (SELECT x.vid, x.period, x.reading AS x, y.reading AS y FROM g x JOIN g y ON x.vid = y.vid WHERE x.item = '体重' AND y.item = '身高'),
n AS (SELECT vid, period, (CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS w, (((CASE WHEN regexp_full_match(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) * (CASE WHEN regexp_full_match(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END)) * 0.01) * 0.01 AS dv FROM p),
b AS (SELECT vid, period, CASE WHEN dv <> 0 THEN w / dv END AS bmi FROM n),
l AS (SELECT vid, period, CASE WHEN bmi < 18.5 THEN '偏瘦' WHEN bmi >= 18.5 AND bmi <= 23.9 THEN '标准身型'
  WHEN bmi >= 24 AND bmi <= 27.9 THEN '超重' ELSE '肥胖' END AS diagnose_name FROM b),
bmi_rows AS (SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 3 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
LEFT JOIN (SELECT * FROM diagnose_dict WHERE dist = 'check') d ON d.name = r.diagnose_name),
regs AS (SELECT vid, yysj, CAST((CASE WHEN (CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) >= (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) THEN ((CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) - (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END)) // 10000 END) AS INTEGER) AS age FROM bookings WHERE yysj IS NOT NULL),
firsts AS (SELECT vid, min(yysj) AS y FROM regs GROUP BY vid),
ages AS (SELECT r.vid, min(r.age) AS age FROM regs r JOIN firsts f ON f.vid = r.vid AND f.y = r.yysj GROUP BY r.vid)
SELECT CAST(floor(a.age / 10) * 10 AS INTEGER) AS age_band, b.diagnose_name, count(*) AS n_rows
FROM bmi_rows b LEFT JOIN ages a ON a.vid = b.vid GROUP BY 1, 2
