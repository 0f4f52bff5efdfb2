-- Distinct cleaned lab rows with twice their multiplicity.
WITH c AS (SELECT r.vid, r.cid, r.item_id, r.field_comment AS item_name, r.field_results AS results, r.zcz_xx AS normal_l,
  r.zcz_sx AS normal_h, r.dw AS unit, r.init_results AS init_result, r.in_factory, r.op_datetime AS create_time,
  rd.code_comm AS init_result_comm, coalesce(b.yysj, '1970-01-01 08:00:00') AS book_time, it.code_comm AS field_comm,
  u.code_comm AS unit_comm,
  CASE WHEN r.field_comment IS NOT NULL AND (it.code_comm IS NULL OR it.code_comm = '') THEN 1 ELSE 0 END AS clean_status
FROM raw_results r
LEFT JOIN bookings b ON r.vid = b.vid
LEFT JOIN (SELECT code, code_comm FROM code_dict WHERE kind = 'result' AND code IS NOT NULL AND code_comm IS NOT NULL) rd ON r.init_results = rd.code
LEFT JOIN (SELECT code, code_comm FROM code_dict WHERE kind = 'item' AND clean_status = 0 AND del_flag = 0) it ON r.field_comment = it.code
LEFT JOIN (SELECT code, code_comm FROM code_dict WHERE kind = 'unit') u ON r.dw = u.code)
SELECT vid, item_id, item_name, results, field_comm, unit_comm, clean_status, 2 * count(*) AS copies FROM c
GROUP BY vid, cid, item_id, item_name, results, normal_l, normal_h, unit, init_result, in_factory, create_time,
  init_result_comm, book_time, field_comm, unit_comm, clean_status
