-- Each abnormal lab result beside the customer's last blood pressure before it.
WITH r AS (SELECT cid, vid, period, item_name_comm AS item, create_time, regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reading FROM exam_results),
p AS (SELECT cid, max(create_time) AS pressure_time, max(TRY_CAST(reading AS DOUBLE)) FILTER (item = '收缩压') AS systolic,
  max(TRY_CAST(reading AS DOUBLE)) FILTER (item = '舒张压') AS diastolic
  FROM r WHERE item IN ('收缩压', '舒张压') AND regexp_full_match(reading, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') GROUP BY cid, vid, period),
l AS (SELECT DISTINCT id, cid, vid, items_name_comm, create_time FROM lab_results WHERE clean_status = '0' AND results_discrete IN ('2', '-2')),
b AS (SELECT l.*, p.* EXCLUDE (cid), row_number() OVER (PARTITION BY l.id ORDER BY p.pressure_time DESC, p.systolic DESC, p.diastolic DESC) AS place
  FROM l LEFT JOIN p ON p.cid = l.cid AND p.pressure_time < l.create_time AND p.systolic IS NOT NULL AND p.diastolic IS NOT NULL)
SELECT id, cid, vid, items_name_comm, create_time, pressure_time, systolic, diastolic FROM b WHERE place = 1
