SELECT course_code, roster_file, last_name, first_name, primary_email, school_email, student_id, penalty_pct, threshold, possible_points, credit_points, total, final, final_pts FROM grades
