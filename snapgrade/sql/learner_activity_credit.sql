SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id, a.activity,
  a.position, coalesce(c.g, 0)::BIGINT AS gain_points, coalesce(c.ch, 0) / 100.0 AS credit
FROM enrolled e
JOIN ract a ON a.roster_file = e.roster_file
LEFT JOIN (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, activity,
    sum(gain) AS g, sum(credit_h) AS ch
  FROM credit GROUP BY ALL
) c ON c.roster_file = e.roster_file AND c.last_name = e.last_name AND c.first_name = e.first_name
  AND c.primary_email = e.primary_email AND c.school_email = e.school_email AND c.student_id = e.student_id
  AND c.activity = a.activity
