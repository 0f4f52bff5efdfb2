-- Numeric lab readings outside a numeric reference bound.
WITH v AS (SELECT id, vid, items_name_comm, (CASE WHEN regexp_full_match(regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS value, (CASE WHEN regexp_full_match(regexp_replace(normal_l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(normal_l, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS normal_l, (CASE WHEN regexp_full_match(regexp_replace(normal_h, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(normal_h, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS normal_h, results_discrete FROM lab_results)
SELECT id, vid, items_name_comm, value, normal_l, normal_h, CASE WHEN value > normal_h THEN 'high' ELSE 'low' END AS direction,
  coalesce(CASE WHEN value > normal_h THEN results_discrete = '2' ELSE results_discrete = '-2' END, false) AS code_agrees
FROM v WHERE value < normal_l OR value > normal_h
