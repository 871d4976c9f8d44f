SELECT course_code, rank, last_name, first_name, primary_email, school_email, student_id, gain_points, credit, lost
FROM (
  SELECT *, (row_number() OVER (PARTITION BY course_code ORDER BY lost DESC,
      last_name, first_name, primary_email,
      school_email, student_id))::INTEGER AS rank
  FROM (
    SELECT course_code, last_name, first_name, primary_email, school_email, student_id,
      sum(gain)::BIGINT AS gain_points, sum(credit_h) / 100.0 AS credit,
      sum(gain)::BIGINT - sum(credit_h) / 100.0 AS lost
    FROM credit GROUP BY course_code, last_name, first_name, primary_email, school_email, student_id
  ) WHERE lost > 0
) WHERE rank <= 10
