-- One row per distinct reading id (rows with one id are copies).
SELECT DISTINCT * FROM lab_results
