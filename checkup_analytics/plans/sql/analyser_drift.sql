-- Readings of one shop, item and unit that have shifted: a cumulative sum's distance from its lowest point so far.
WITH r AS (SELECT DISTINCT id, vid, regexp_replace(items_name_comm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item, unit_comm,
  substr(period, 1, 4) || substr(period, 6, 2) AS month, regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reading
  FROM lab_results WHERE clean_status = '0' AND items_name_comm IS NOT NULL),
m AS (SELECT b.jjzh AS shop_no, item, unit_comm, month, avg(TRY_CAST(reading AS DOUBLE)) AS mean FROM r JOIN (SELECT DISTINCT vid, jjzh FROM bookings) b ON b.vid = r.vid
  WHERE regexp_full_match(reading, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY shop_no, item, unit_comm ORDER BY month) AS place FROM m),
b AS (SELECT *, avg(mean) FILTER (place <= 12) OVER g AS base_mean, stddev_samp(mean) FILTER (place <= 12) OVER g AS base_sd FROM o WINDOW g AS (PARTITION BY shop_no, item, unit_comm)),
z AS (SELECT *, (mean - base_mean) / base_sd AS z FROM b WHERE place > 12 AND base_sd > 1e-9 * abs(base_mean)),
c AS (SELECT *, sum(z - 0.5) OVER t AS rise, sum(-z - 0.5) OVER t AS fall FROM z WINDOW t AS (PARTITION BY shop_no, item, unit_comm ORDER BY month)),
d AS (SELECT *, rise - least(0, min(rise) OVER t) > 8 AS up, fall - least(0, min(fall) OVER t) > 8 AS down FROM c WINDOW t AS (PARTITION BY shop_no, item, unit_comm ORDER BY month))
SELECT shop_no, item, unit_comm, min(month) AS first_month, arg_min(CASE WHEN up THEN 'up' ELSE 'down' END, month) AS direction, any_value(base_mean) AS base_mean, any_value(base_sd) AS base_sd
FROM d WHERE up OR down GROUP BY shop_no, item, unit_comm
