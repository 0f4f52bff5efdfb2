-- Category diagnosis when the category's greatest code is '2'.
WITH l AS (SELECT lr.vid, lr.period, c.diagnose_small AS diagnose_name
  FROM lab_results lr JOIN test_category c ON lr.small_category = c.small_category AND c.type <> '特殊'
  GROUP BY lr.vid, lr.period, lr.small_category, c.diagnose_small HAVING max(lr.results_discrete) = '2')
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 2 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT * FROM l) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'test') d ON d.name = r.diagnose_name
