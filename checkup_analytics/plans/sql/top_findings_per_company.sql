-- Five most frequent findings per employer, by visits.
WITH t AS (SELECT DISTINCT vid, unnest(list_filter(list_transform(coalesce(string_split_regex(diagnose_result_comm, '[,，]'), []::VARCHAR[]), lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda t: t <> '')) AS token FROM findings),
c AS (SELECT DISTINCT vid, dwdm AS company_code FROM bookings),
n AS (SELECT c.company_code, t.token, count(*) AS n_visits FROM t JOIN c ON c.vid = t.vid GROUP BY 1, 2),
r AS (SELECT company_code, CAST(row_number() OVER (PARTITION BY company_code ORDER BY n_visits DESC, token ASC) AS INTEGER) AS rank, token, n_visits FROM n)
SELECT company_code, rank, token, n_visits FROM r WHERE rank <= 5
