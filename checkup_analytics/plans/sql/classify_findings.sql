-- One classified row per finding token.
SELECT f.detail_id, f.vid, f.cid, f.dept, f.diagnose_result_comm, f.doctor, f.create_time, f.period,
  f.tok AS sub_diagnose_result_comm, c.first_level_classify, c.second_level_classify,
  c.diagnose_comm AS diagnose_result_comm_comm, c.severity, c.system, c.sex
FROM (SELECT *, unnest(string_split_regex(diagnose_result_comm, '[,，]')) AS tok FROM findings) f
LEFT JOIN diagnose_classify c ON c.diagnose = f.tok
