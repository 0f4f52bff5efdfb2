-- Each customer's employer and membership over time.
WITH registered AS (
  SELECT cid, yydjsj, max(nullif(dwdm, '')) AS dwdm, max(nullif(member_type, '')) AS member_type FROM bookings GROUP BY cid, yydjsj
),
in_force AS (
  SELECT cid, yydjsj, row_number() OVER by_time AS nr,
    last_value(dwdm IGNORE NULLS) OVER by_time AS company_code, last_value(member_type IGNORE NULLS) OVER by_time AS member_type
  FROM registered WINDOW by_time AS (PARTITION BY cid ORDER BY yydjsj ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
compared AS (
  SELECT *, lag(company_code) OVER by_time AS company_before, lag(member_type) OVER by_time AS member_before
  FROM in_force WINDOW by_time AS (PARTITION BY cid ORDER BY yydjsj)
)
SELECT cid, yydjsj AS valid_from, lead(yydjsj) OVER (PARTITION BY cid ORDER BY yydjsj) AS valid_to, company_code, member_type
FROM compared
WHERE nr = 1 OR company_code IS DISTINCT FROM company_before OR member_type IS DISTINCT FROM member_before
