SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, activity, file_name, snapshot_time, due_date, days_late, points, gain FROM ledger
