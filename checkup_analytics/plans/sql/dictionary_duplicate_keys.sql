-- Dictionary keys listed more than once.
WITH e AS (
  SELECT 'item' AS dictionary, code AS key, code_comm AS value FROM code_dict WHERE kind = 'item' AND clean_status = 0 AND del_flag = 0
  UNION ALL SELECT 'unit', code, code_comm FROM code_dict WHERE kind = 'unit'
  UNION ALL SELECT 'result', code, code_comm FROM code_dict WHERE kind = 'result' AND code IS NOT NULL AND code_comm IS NOT NULL
  UNION ALL SELECT 'classify', diagnose, diagnose_comm FROM diagnose_classify
  UNION ALL SELECT 'dict_' || dist, name, CAST(id AS VARCHAR) FROM diagnose_dict)
SELECT dictionary, key, count(*) AS n_entries, count(DISTINCT value) AS n_values FROM e WHERE key IS NOT NULL
GROUP BY dictionary, key HAVING count(*) > 1
