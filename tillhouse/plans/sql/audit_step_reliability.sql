SELECT job_name, step_name, count(*) AS attempts, count(*) - count(DISTINCT run_id) AS retries,
       count(*) FILTER (status = 'FAILED') AS failures, count(*) FILTER (ended_at IS NULL) AS unfinished,
       100 * failures / attempts AS failure_pct, avg(duration_seconds) AS avg_seconds,
       max(duration_seconds) AS max_seconds, max(ended_at) FILTER (status = 'SUCCESS') AS last_success_at
FROM ${audit_log_steps}
GROUP BY job_name, step_name
