-- Stored items that may be expired without touching the latest complete result.
WITH runs AS (
  SELECT analysis, run_id, coalesce(bool_or(complete), false) AS whole, max(stored_bytes) AS stored_bytes
  FROM report_runs GROUP BY ALL
), epochs AS (
  SELECT query_name, epoch, kind, coalesce(bool_or(complete), false) AS whole, max(stored_bytes) AS stored_bytes
  FROM changelog_epochs GROUP BY ALL
)
SELECT 'report_run' AS source, analysis AS name, run_id AS number, 'result' AS kind, stored_bytes
FROM runs r
WHERE run_id < (SELECT max(run_id) FROM runs n WHERE n.analysis = r.analysis AND n.whole)
UNION ALL
SELECT 'changelog_epoch', query_name, epoch, kind, stored_bytes
FROM epochs e
WHERE CASE kind WHEN 'snapshot' THEN epoch WHEN 'changes' THEN epoch - 1 END
      < (SELECT max(epoch) FROM epochs n WHERE n.query_name = e.query_name AND n.whole AND n.kind = 'snapshot')
