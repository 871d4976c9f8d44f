SELECT course_code, student_id,
  count(DISTINCT (last_name, first_name, primary_email, school_email, student_id)) AS identities,
  list_sort(list(DISTINCT primary_email)) AS primary_emails
FROM pgl WHERE student_id <> ''
GROUP BY course_code, student_id
HAVING count(DISTINCT (last_name, first_name, primary_email, school_email, student_id)) >= 2
