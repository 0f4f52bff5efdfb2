-- Visits per set of three co-occurring terms.
WITH t AS (SELECT DISTINCT vid, unnest(list_filter(list_transform(coalesce(string_split_regex(diagnose_result_comm, '[,，]'), []::VARCHAR[]), lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda t: t <> '')) AS term FROM findings)
SELECT a.term || ',' || b.term || ',' || c.term AS combination, count(*) AS n_visits
FROM t a JOIN t b ON a.vid = b.vid AND a.term < b.term JOIN t c ON b.vid = c.vid AND b.term < c.term GROUP BY 1
