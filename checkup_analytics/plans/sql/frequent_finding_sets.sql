-- Finding sets contained in at least 100 visits, grown one term at a time in code-point order.
WITH RECURSIVE t AS (SELECT DISTINCT vid, unnest(list_filter(list_transform(coalesce(string_split_regex(diagnose_result_comm, '[,，]'), []::VARCHAR[]), lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda t: t <> '')) AS term FROM findings),
tv AS (SELECT term, list(vid) AS vids FROM t GROUP BY term),
sets(items, last_term, vids) AS (
  SELECT [term], term, vids FROM tv WHERE len(vids) >= 100
  UNION ALL
  SELECT list_append(s.items, tv.term), tv.term, list_intersect(s.vids, tv.vids)
  FROM sets s JOIN tv ON tv.term > s.last_term
  WHERE len(list_intersect(s.vids, tv.vids)) >= 100)
SELECT array_to_string(items, ',') AS itemset, CAST(len(items) AS INTEGER) AS size, CAST(len(vids) AS BIGINT) AS n_visits FROM sets
