SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, activity, file_name,
  days_late, gain, credit_h / 100.0 AS credit
FROM credit WHERE gain > 0 AND credit_h < 0
