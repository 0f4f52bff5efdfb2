-- Registration defects per shop.
WITH g AS (SELECT *, count(*) AS c FROM bookings GROUP BY ALL)
SELECT jjzh AS shop_no, CAST(sum(c) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN cust_csrq IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_birth_null,
  CAST(sum(CASE WHEN cust_csrq IS NOT NULL AND regexp_replace(cust_csrq, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN c ELSE 0 END) AS BIGINT) AS n_birth_blank,
  CAST(sum(CASE WHEN cust_csrq IS NOT NULL AND regexp_replace(cust_csrq, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_birth_junk,
  CAST(sum(CASE WHEN (CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(cust_csrq, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) > (CASE WHEN regexp_full_match(yysj, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') AND try_strptime(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g'), '%Y%m%d') IS NOT NULL THEN CAST(regexp_replace(regexp_extract(yysj, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '[-/]', '', 'g') AS INTEGER) END) THEN c ELSE 0 END) AS BIGINT) AS n_birth_after,
  CAST(sum(CASE WHEN yysj IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_book_null,
  CAST(sum(c - 1) AS BIGINT) AS n_repeats
FROM g GROUP BY jjzh
