WITH verdicts AS (
    SELECT batch, r.rule, r.column_name, run_at, run_id, bool_and(r.success) AS passed
    FROM (SELECT *, unnest(results) AS r FROM validation_runs)
    WHERE r.success IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER runs AS place, lead(run_at) OVER runs AS next_at,
           row_number() OVER runs - row_number() OVER (
               PARTITION BY batch, rule, column_name, passed ORDER BY run_at, run_id
           ) AS streak
    FROM verdicts
    WINDOW runs AS (PARTITION BY batch, rule, column_name ORDER BY run_at, run_id)
)
SELECT batch, rule, column_name, arg_min(run_id, place) AS first_run_id, min(run_at) AS started_at,
       count(*) AS failed_runs, last(next_at ORDER BY place) AS fixed_at,
       min(place) > 1 AS is_regression
FROM numbered
WHERE NOT passed
GROUP BY batch, rule, column_name, streak
