-- Visits matching an accepted combination signature.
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
