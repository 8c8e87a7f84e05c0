"""DuckDB statement that restates the job health report."""

from __future__ import annotations

JOB_HEALTH_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY started_at, run_id) AS n
    FROM job_runs WHERE started_at <= TIMESTAMP '2026-03-01 12:00:00'
), done AS (
    SELECT pipeline, max(n) AS last_n, coalesce(max(n) FILTER (status = 'completed'), 0) AS success_n
    FROM runs GROUP BY pipeline
)
SELECT r.pipeline,
       max(r.status) FILTER (r.n = d.last_n),
       max(r.started_at) FILTER (r.n = d.last_n),
       max(r.started_at) FILTER (r.n = d.success_n),
       count(*) FILTER (r.status = 'failed' AND r.n > d.success_n),
       avg(epoch_us(r.ended_at) - epoch_us(r.started_at)) FILTER (r.status = 'completed' AND r.ended_at >= r.started_at) / 1e6
FROM runs r JOIN done d ON r.pipeline IS NOT DISTINCT FROM d.pipeline
GROUP BY r.pipeline
"""

ORACLES = {"job_health": JOB_HEALTH_SQL}
