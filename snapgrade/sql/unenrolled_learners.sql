SELECT r.roster_file, p.last_name, p.first_name, p.primary_email, p.school_email, p.student_id,
  count(DISTINCT p.file_name) AS files, max(p.snapshot_time) AS last_snapshot_time
FROM (SELECT course_code, file_name AS roster_file FROM rgood) r
JOIN pgl p ON p.course_code = r.course_code
WHERE NOT EXISTS (
  SELECT 1 FROM enrolled e WHERE e.roster_file = r.roster_file AND e.last_name = p.last_name
    AND e.first_name = p.first_name AND e.primary_email = p.primary_email AND e.school_email = p.school_email
    AND e.student_id = p.student_id)
GROUP BY r.roster_file, p.last_name, p.first_name, p.primary_email, p.school_email, p.student_id
