-- Booked visits without a reading within four hours of the booking.
WITH b AS (SELECT DISTINCT vid, yysj AS book_time, TRY_CAST(yysj AS TIMESTAMP) AS t FROM bookings WHERE regexp_full_match(yysj, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
r AS (SELECT DISTINCT vid, TRY_CAST(op_datetime AS TIMESTAMP) AS t FROM raw_results WHERE regexp_full_match(op_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
SELECT vid, book_time, strftime(t + INTERVAL 4 HOURS, '%Y-%m-%d %H:%M:%S') AS deadline
FROM b WHERE t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.vid = b.vid AND r.t BETWEEN b.t AND b.t + INTERVAL 4 HOURS)
