SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id, e.due_date
FROM enrolled e
WHERE NOT EXISTS (
  SELECT 1 FROM pgl p WHERE p.course_code = e.course_code AND p.last_name = e.last_name
    AND p.first_name = e.first_name AND p.primary_email = e.primary_email AND p.school_email = e.school_email
    AND p.student_id = e.student_id)
