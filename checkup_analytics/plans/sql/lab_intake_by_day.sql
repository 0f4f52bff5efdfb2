-- Raw lab readings received, repeated, loaded and quarantined per day.
WITH readings AS (SELECT *, count(*) AS copies FROM raw_results GROUP BY ALL),
good_items AS (
  SELECT DISTINCT code FROM code_dict WHERE kind = 'item' AND clean_status = 0 AND del_flag = 0 AND code_comm <> ''
),
checked AS (
  SELECT left(op_datetime, 10) AS day, copies,
    field_results IS NULL OR (field_comment IS NOT NULL AND NOT EXISTS (SELECT 1 FROM good_items g WHERE g.code = field_comment)) AS bad
  FROM readings
)
SELECT day, CAST(sum(copies) AS BIGINT) AS n_received, CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
  count(*) FILTER (WHERE NOT bad) AS n_loaded, count(*) FILTER (WHERE bad) AS n_quarantined
FROM checked GROUP BY day
