-- Cleaned exam readings with a result code and the classes of their item.
WITH e AS (
{clean_exam_results}
),
k AS (SELECT DISTINCT items_name_comm, small_category, classify, system, is_special FROM lab_results
  WHERE items_name_comm IS NOT NULL AND small_category IS NOT NULL AND classify IS NOT NULL AND system IS NOT NULL AND is_special IS NOT NULL),
t AS (SELECT *, regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt, regexp_replace(normal_l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lt, regexp_replace(normal_h, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ht FROM e),
n AS (SELECT *, CASE WHEN regexp_full_match(rt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rt AS DOUBLE) END AS r,
  CASE WHEN regexp_full_match(lt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lt AS DOUBLE) END AS l,
  CASE WHEN regexp_full_match(ht, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ht AS DOUBLE) END AS h FROM t)
SELECT n.vid, n.field_comm AS items_name_comm, n.results,
  CASE WHEN r IS NOT NULL AND (l IS NOT NULL OR h IS NOT NULL) THEN CASE WHEN r > h THEN '2' WHEN r < l THEN '-2' ELSE '0' END
    WHEN n.init_result_comm = '阳性' THEN '2' WHEN n.init_result_comm IN ('阴性', '正常') THEN '0' END AS results_discrete,
  n.normal_l, n.normal_h, CAST(n.clean_status AS VARCHAR) AS clean_status, k.small_category, k.classify, k.system, k.is_special, n.period
FROM n LEFT JOIN k ON k.items_name_comm = n.field_comm
