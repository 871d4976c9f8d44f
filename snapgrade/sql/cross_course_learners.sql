SELECT student_id, count(DISTINCT course_code) AS n_courses, list_sort(list(DISTINCT course_code)) AS courses,
  count(DISTINCT (last_name, first_name, primary_email, school_email, student_id)) AS identities
FROM pgl WHERE student_id <> ''
GROUP BY student_id HAVING count(DISTINCT course_code) >= 2
