SELECT course_code, last_name, first_name, primary_email, school_email, student_id, file_name, snapshot_time,
  (row_number() OVER (PARTITION BY course_code, last_name, first_name, primary_email, school_email, student_id
                      ORDER BY snapshot_time, file_name))::INTEGER AS seq
FROM (SELECT DISTINCT course_code, file_name, snapshot_time, last_name, first_name, primary_email, school_email, student_id FROM pgl)
