SELECT g.course_code, g.roster_file, count(*) AS enrolled,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM ledger l WHERE l.roster_file = g.roster_file AND l.last_name = g.last_name
      AND l.first_name = g.first_name AND l.primary_email = g.primary_email AND l.school_email = g.school_email
      AND l.student_id = g.student_id)) AS no_snapshot,
  avg(g.total) AS mean_total,
  count(*) FILTER (WHERE g.possible_points > 0 AND g.credit_h >= g.threshold * g.possible_points) AS full_credit,
  count(*) FILTER (WHERE g.possible_points > 0 AND g.credit_h = g.threshold * g.possible_points) AS on_threshold
FROM grades g GROUP BY g.course_code, g.roster_file
