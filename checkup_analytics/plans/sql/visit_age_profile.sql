-- Each booked visit's earliest booking time and its least known age then.
WITH r AS (SELECT DISTINCT vid, yysj, cust_csrq FROM bookings),
d AS (SELECT vid, yysj, TRY_CAST(strftime(TRY_CAST(substr(yysj, 1, 10) AS DATE), '%Y%m%d') AS INT) AS booked,
  CASE WHEN regexp_full_match(cust_csrq, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
    THEN TRY_CAST(strftime(try_strptime(replace(replace(split_part(cust_csrq, ' ', 1), '-', ''), '/', ''), '%Y%m%d'), '%Y%m%d') AS INT) END AS born FROM r),
f AS (SELECT *, min(yysj) OVER (PARTITION BY vid) AS book_time FROM d)
SELECT vid, book_time, CAST(min(CASE WHEN booked >= born THEN (booked - born) // 10000 END) FILTER (yysj = book_time) AS INT) AS age FROM f GROUP BY vid, book_time
