SELECT roster_file, activity, gain_points, late_points, late_learners,
  CASE WHEN gain_points <> 0 THEN late_points / gain_points::DOUBLE END AS late_share
FROM (
  SELECT roster_file, activity, sum(gain)::BIGINT AS gain_points,
    coalesce(sum(gain) FILTER (WHERE days_late > 0), 0)::BIGINT AS late_points,
    count(DISTINCT (last_name, first_name, primary_email, school_email, student_id))
      FILTER (WHERE days_late > 0 AND gain > 0) AS late_learners
  FROM ledger GROUP BY roster_file, activity
)
