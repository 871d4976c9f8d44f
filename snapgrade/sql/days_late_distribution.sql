SELECT course_code, days_late, count(*) FILTER (WHERE gain > 0) AS positive_gains, sum(gain)::BIGINT AS gain_points,
  count(DISTINCT (roster_file, last_name, first_name, primary_email, school_email, student_id)) AS learners
FROM ledger GROUP BY course_code, days_late
