SELECT min(course_code) AS course_code, file_name, last_name, first_name, primary_email, school_email, student_id,
  list_sort(list(DISTINCT line_no)) AS line_nos
FROM pdata
GROUP BY file_name, last_name, first_name, primary_email, school_email, student_id
HAVING count(DISTINCT line_no) >= 2
