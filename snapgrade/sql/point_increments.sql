SELECT course_code, last_name, first_name, primary_email, school_email, student_id, activity, file_name, snapshot_time, points, gain FROM incr
