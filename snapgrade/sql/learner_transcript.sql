SELECT student_id, count(*) AS roster_files, count(final) AS graded, avg(final) AS mean_final,
  count(*) FILTER (WHERE final = 100) AS full_credit, list(DISTINCT course_code ORDER BY course_code) AS courses
FROM grades WHERE student_id <> '' GROUP BY student_id
