SELECT course_code, roster_file, last_name, first_name, primary_email, school_email, student_id, due_date FROM enrolled
