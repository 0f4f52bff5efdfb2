-- Watch-list terms per finding summary, in list order.
SELECT vid, period, array_to_string(list_filter(['脂肪肝', '甲状腺结节', '肺结节', '血压偏高', '血脂偏高'], lambda w: list_contains(coalesce(string_split_regex(diagnose_result_comm, '[,，]'), []::VARCHAR[]), w)), ',') AS matched FROM findings
