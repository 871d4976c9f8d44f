SELECT course_code, last_name, first_name, primary_email, school_email, student_id, activity,
  min(snapshot_time) AS first_seen,
  min(snapshot_time) FILTER (WHERE pct >= 100) AS completed_at,
  arg_min(file_name, (snapshot_time, file_name)) FILTER (WHERE pct >= 100) AS completed_file
FROM snap GROUP BY ALL
