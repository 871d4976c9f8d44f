SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id, a.activity,
  round_even(a.max_points * coalesce(try_cast(e.cells[a.col] AS DOUBLE), 0.0) / 100.0, 0)::BIGINT AS roster_points,
  s.at_due AS snapshot_points,
  s.at_due IS NULL OR s.at_due <> round_even(a.max_points * coalesce(try_cast(e.cells[a.col] AS DOUBLE), 0.0) / 100.0, 0)
    AS differs
FROM enrolled e JOIN ract a ON a.roster_file = e.roster_file
LEFT JOIN (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, activity,
    arg_max(points, (snapshot_time, file_name)) AS at_due
  FROM ledger WHERE snapshot_time <= due_date GROUP BY ALL
) s ON s.roster_file = e.roster_file AND s.last_name = e.last_name AND s.first_name = e.first_name
  AND s.primary_email = e.primary_email AND s.school_email = e.school_email AND s.student_id = e.student_id
  AND s.activity = a.activity
