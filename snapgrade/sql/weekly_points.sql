SELECT course_code, date_trunc('week', snapshot_time)::DATE AS week_start, sum(gain)::BIGINT AS gain_points,
  coalesce(sum(gain) FILTER (WHERE gain > 0), 0)::BIGINT AS positive_points,
  count(DISTINCT (last_name, first_name, primary_email, school_email, student_id)) FILTER (WHERE gain > 0) AS active_learners
FROM incr GROUP BY ALL
