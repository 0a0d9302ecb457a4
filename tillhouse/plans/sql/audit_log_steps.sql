SELECT s.log_id, s.run_id, s.job_name, s.step_name, s.logged_at AS started_at, e.logged_at AS ended_at,
       date_diff('second', date_trunc('second', s.logged_at), date_trunc('second', e.logged_at)) AS duration_seconds,
       coalesce(e.status, 'RUNNING') AS status, e.rows_processed, e.error_message, e.dq_score
FROM etl_step_log s
LEFT JOIN etl_step_log e
       ON e.run_id = s.run_id AND e.job_name = s.job_name AND e.step_name = s.step_name AND e.status <> 'RUNNING'
      AND (e.logged_at, e.log_id) > (s.logged_at, s.log_id)
WHERE s.status = 'RUNNING'
QUALIFY row_number() OVER (PARTITION BY s.log_id ORDER BY e.logged_at, e.log_id) = 1
