-- Unsplit finding summaries that name a recorded-finding diagnosis.
SELECT r.vid, CAST(d.id AS BIGINT) AS diagnose_id, r.diagnose_name, 0 AS flag, r.period, 1 AS source_type, d.part, d.small_classify, d.middle_classify, d.big_classify, CAST(d.severity AS INTEGER) AS severity, d.system, d.sex
FROM (SELECT vid, period, diagnose_result_comm AS diagnose_name FROM findings) r
INNER JOIN (SELECT * FROM diagnose_dict WHERE dist = 'origin') d ON d.name = r.diagnose_name
