SELECT e.course_code, e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
  e.due_date, coalesce(f.files, 0) AS snapshots_before_due, coalesce(p.pts, 0)::BIGINT AS points_at_due,
  n.possible_points,
  CASE WHEN n.possible_points > 0 THEN coalesce(p.pts, 0) / n.possible_points::DOUBLE END AS share
FROM enrolled e
JOIN possible n ON n.roster_file = e.roster_file
LEFT JOIN (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, sum(at_due) AS pts
  FROM (
    SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, activity,
      arg_max(points, (snapshot_time, file_name)) AS at_due
    FROM ledger WHERE snapshot_time <= due_date GROUP BY ALL
  ) GROUP BY ALL
) p ON p.roster_file = e.roster_file AND p.last_name = e.last_name AND p.first_name = e.first_name AND p.primary_email = e.primary_email
  AND p.school_email = e.school_email AND p.student_id = e.student_id
LEFT JOIN (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, count(DISTINCT file_name) AS files
  FROM ledger WHERE snapshot_time <= due_date GROUP BY ALL
) f ON f.roster_file = e.roster_file AND f.last_name = e.last_name AND f.first_name = e.first_name AND f.primary_email = e.primary_email
  AND f.school_email = e.school_email AND f.student_id = e.student_id
