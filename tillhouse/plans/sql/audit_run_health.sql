WITH attempts AS ${audit_log_steps}
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY started_at DESC, log_id DESC)::INT AS list_position,
       log_id, run_id, job_name, step_name, started_at, status, error_message
FROM (SELECT 'latest' AS list_name, * FROM attempts UNION ALL SELECT 'failed', * FROM attempts WHERE status = 'FAILED')
QUALIFY list_position <= if(list_name = 'latest', 1, 20)
