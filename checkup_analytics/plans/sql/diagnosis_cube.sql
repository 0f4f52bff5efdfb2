-- Prevalence of each diagnosis by employer, sex, age band and month, with all subtotals.
WITH diagnosis AS (
{diagnosis_fact}
),
profile AS (
{visit_age_profile}
),
v AS (SELECT p.vid, min(b.dwdm) AS company_code, min(b.cust_xb) AS sex, CAST(floor(any_value(p.age) / 10) * 10 AS INT) AS age_band,
  any_value(substr(p.book_time, 1, 4) || substr(p.book_time, 6, 2)) AS month FROM profile p JOIN bookings b ON b.vid = p.vid GROUP BY p.vid),
g AS (SELECT grouping(company_code, sex, age_band, month) AS g, company_code, sex, age_band, month, count(*) AS n FROM v GROUP BY CUBE (company_code, sex, age_band, month)),
d AS (SELECT DISTINCT vid, diagnose_name FROM diagnosis),
n AS (SELECT grouping(company_code, sex, age_band, month) AS g, grouping(diagnose_name) AS every_name, company_code, sex, age_band, month, diagnose_name, count(*) AS n
  FROM v JOIN d ON d.vid = v.vid GROUP BY CUBE (company_code, sex, age_band, month, diagnose_name))
SELECT concat_ws(',', CASE WHEN n.g & 8 = 0 THEN 'company_code' END, CASE WHEN n.g & 4 = 0 THEN 'sex' END, CASE WHEN n.g & 2 = 0 THEN 'age_band' END,
  CASE WHEN n.g & 1 = 0 THEN 'month' END) AS grouped_by, n.company_code, n.sex, n.age_band, n.month, diagnose_name, n.n AS n_visits, g.n AS group_visits, n.n / g.n AS rate
FROM n JOIN g ON n.g = g.g AND n.company_code IS NOT DISTINCT FROM g.company_code AND n.sex IS NOT DISTINCT FROM g.sex
  AND n.age_band IS NOT DISTINCT FROM g.age_band AND n.month IS NOT DISTINCT FROM g.month
WHERE every_name = 0
