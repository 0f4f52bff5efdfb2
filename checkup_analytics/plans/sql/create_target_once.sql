-- Registration rows once, from the first load.
SELECT vid, cid, coalesce(bz_bm1, bz_bm2) AS department, CAST((CASE WHEN (CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) >= (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) THEN ((CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) - (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END)) // 10000 END) AS INTEGER) AS age,
  CASE WHEN cust_csrq IS NULL THEN 1 ELSE 0 END AS clean_status FROM bookings
