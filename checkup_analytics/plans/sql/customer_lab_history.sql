-- Mean value per customer, item, unit and period, beside the period before.
WITH r AS (SELECT DISTINCT id, cid, regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item, unit_comm, period,
  regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reading
  FROM lab_results WHERE clean_status = '0' AND items_name_comm IS NOT NULL),
v AS (SELECT cid, item, unit_comm, period, avg(TRY_CAST(reading AS DOUBLE)) AS value FROM r
  WHERE regexp_full_match(reading, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') GROUP BY ALL)
SELECT cid, item, unit_comm, period, value,
  (SELECT max(p.period) FROM v p WHERE p.cid = v.cid AND p.item = v.item AND p.unit_comm IS NOT DISTINCT FROM v.unit_comm AND p.period < v.period) AS previous_period,
  (SELECT arg_max(p.value, p.period) FROM v p WHERE p.cid = v.cid AND p.item = v.item AND p.unit_comm IS NOT DISTINCT FROM v.unit_comm AND p.period < v.period) AS previous_value
FROM v
