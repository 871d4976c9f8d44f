SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, file_name,
  min(snapshot_time) AS snapshot_time, min(days_late) AS days_late, sum(gain)::BIGINT AS gain_points
FROM ledger
GROUP BY roster_file, last_name, first_name, primary_email, school_email, student_id, file_name
