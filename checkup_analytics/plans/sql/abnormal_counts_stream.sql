-- Rows and abnormal results per hour of result time and category.
SELECT CASE WHEN regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}') THEN substr(create_time, 1, 13) || ':00:00' END AS hour,
  small_category, count(*) AS n_rows, CAST(sum(CASE WHEN results_discrete IN ('2', '-2') THEN 1 ELSE 0 END) AS BIGINT) AS n_abnormal
FROM lab_results GROUP BY 1, 2
