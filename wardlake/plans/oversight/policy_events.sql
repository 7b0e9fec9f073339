FROM policy_log WHERE policy_log_time >= TIMESTAMP '2023-12-31 23:59:00'
