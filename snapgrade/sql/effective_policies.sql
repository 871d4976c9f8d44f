SELECT course_code, roster_file, policy_id, penalty_pct, threshold FROM pol
