SELECT b.course_code, b.roster_file, b.base_due,
  count(g.file_name) FILTER (WHERE g.snapshot_time <= b.base_due) AS before_due,
  max(g.snapshot_time) FILTER (WHERE g.snapshot_time <= b.base_due) AS last_before,
  min(g.snapshot_time) FILTER (WHERE g.snapshot_time > b.base_due) AS first_after,
  date_diff('microsecond', b.base_due, min(g.snapshot_time) FILTER (WHERE g.snapshot_time > b.base_due))
    / 3600000000.0 AS hours_after
FROM (
  SELECT course_code, roster_file, due_date AS base_due
  FROM (SELECT course_code, roster_file, due_date, count(*) AS n FROM enrolled GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY roster_file ORDER BY n DESC, due_date) = 1
) b
LEFT JOIN pgood g ON g.course_code = b.course_code
GROUP BY b.course_code, b.roster_file, b.base_due
