SELECT a.course_code, a.roster_file, a.activity, a.max_points,
  coalesce(n.enrolled, 0) AS enrolled, coalesce(c.on_time, 0) AS completed_on_time, coalesce(c.ever, 0) AS completed_ever,
  CASE WHEN coalesce(n.enrolled, 0) > 0 THEN coalesce(c.on_time, 0) / n.enrolled::DOUBLE END AS share_on_time
FROM ract a
LEFT JOIN (SELECT roster_file, count(*) AS enrolled FROM enrolled GROUP BY roster_file) n ON n.roster_file = a.roster_file
LEFT JOIN (
  SELECT roster_file, activity, count(*) FILTER (WHERE at_due >= max_points) AS on_time,
    count(*) FILTER (WHERE best >= max_points) AS ever
  FROM (
    SELECT roster_file, activity, last_name, first_name, primary_email, school_email, student_id,
      any_value(max_points) AS max_points, max(points) AS best,
      arg_max(points, (snapshot_time, file_name)) FILTER (WHERE snapshot_time <= due_date) AS at_due
    FROM ledger GROUP BY ALL
  ) GROUP BY roster_file, activity
) c ON c.roster_file = a.roster_file AND c.activity = a.activity
