-- Lab rows of November 2017 to February 2018.
SELECT * FROM lab_results WHERE (CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}') THEN substr(period, 1, 4) || substr(period, 6, 2) END) BETWEEN '201711' AND '201802'
