-- Exam groups where the text and numeric maxima differ.
WITH g AS (SELECT vid, period, item_name_comm, max(results) AS text_max, max((CASE WHEN regexp_full_match(regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END)) AS numeric_max FROM exam_results WHERE results IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM g WHERE numeric_max IS NOT NULL AND ((CASE WHEN regexp_full_match(regexp_replace(text_max, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(text_max, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(text_max, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(text_max, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <> numeric_max)
