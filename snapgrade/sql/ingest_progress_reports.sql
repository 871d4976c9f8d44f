SELECT course_code, file_name, snapshot_time, last_name, first_name, primary_email, school_email, student_id, activity, max_points, pct, points FROM snap
