SELECT run_id, batch, run_at, passed, failed, (checks - passed - failed)::INT AS errored,
       checks > 0 AND passed = checks AS success,
       100.0 * passed / nullif(checks, 0) AS success_pct,
       row_number() OVER (PARTITION BY batch ORDER BY run_at DESC, run_id DESC) = 1 AS is_latest
FROM (
    SELECT *, coalesce(len(results), 0) AS checks,
           coalesce(len([r FOR r IN results IF r.success]), 0)::INT AS passed,
           coalesce(len([r FOR r IN results IF NOT r.success]), 0)::INT AS failed
    FROM validation_runs
)
