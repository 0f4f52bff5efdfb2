-- Share of each employer's visits carrying each diagnosis.
WITH diagnosis AS (
{diagnosis_fact}
),
c AS (SELECT DISTINCT vid, dwdm AS company_code FROM bookings),
cv AS (SELECT company_code, count(DISTINCT vid) AS company_visits FROM c GROUP BY company_code),
nv AS (SELECT c.company_code, d.diagnose_name, count(DISTINCT d.vid) AS n_visits FROM diagnosis d JOIN c ON c.vid = d.vid GROUP BY 1, 2)
SELECT nv.company_code, nv.diagnose_name, nv.n_visits, cv.company_visits, nv.n_visits / cv.company_visits AS rate
FROM nv JOIN cv ON nv.company_code IS NOT DISTINCT FROM cv.company_code
