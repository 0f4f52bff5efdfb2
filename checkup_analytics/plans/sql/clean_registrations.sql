-- Registration rows from bookings, loaded at 2019-01-01 00:00:00.
SELECT '2019-01-01 00:00:00' AS clean_date, bz_sfzhm AS id_card, coalesce(bz_bm1, bz_bm2) AS department, dwdm AS company_code, vid, cid, cust_name AS name, cust_xb AS sex, cust_csrq AS birth_date, cust_zy AS job, cust_gzhy AS job_industry, yysj AS book_time, yydjr AS book_person, yydjsj AS book_reg_time, jjzh AS shop_no, status, qtdjr AS other_reg_person, qtdjsj AS other_reg_time, tjsj AS body_check_time, tjzzsj AS body_check_org_time, member_type, print_time,
  CAST((CASE WHEN (CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) >= (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) THEN ((CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) - (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END)) // 10000 END) AS INTEGER) AS age,
  CASE WHEN cust_csrq IS NULL THEN 1 ELSE 0 END AS clean_status
FROM bookings
