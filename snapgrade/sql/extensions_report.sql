SELECT e.course_code, e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
  e.due_date, b.base_due, date_diff('microsecond', b.base_due, e.due_date) / 3600000000.0 AS extension_hours
FROM enrolled e
JOIN (
  SELECT roster_file, due_date AS base_due FROM (SELECT roster_file, due_date, count(*) AS n FROM enrolled GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY roster_file ORDER BY n DESC, due_date) = 1
) b ON b.roster_file = e.roster_file
WHERE e.due_date <> b.base_due
