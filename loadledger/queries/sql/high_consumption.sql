SELECT * EXCLUDE (run_grp) FROM {{summarize_runs}}
ORDER BY consecutive_hours DESC, device_id, window_start LIMIT 20
