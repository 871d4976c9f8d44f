SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, penalty_pct,
  CASE WHEN possible_points > 0 THEN ch / possible_points::DOUBLE END AS total,
  CASE WHEN possible_points > 0 THEN
    CASE WHEN ch >= threshold * possible_points THEN 100.0 ELSE ch / possible_points::DOUBLE END END AS final
FROM (
  SELECT g.roster_file, g.last_name, g.first_name, g.primary_email, g.school_email, g.student_id, g.threshold,
    g.possible_points, r.penalty_pct,
    coalesce((SELECT sum(l.gain * (100 - greatest(l.days_late, 0) * r.penalty_pct)) FROM ledger l
      WHERE l.roster_file = g.roster_file AND l.last_name = g.last_name AND l.first_name = g.first_name
        AND l.primary_email = g.primary_email AND l.school_email = g.school_email AND l.student_id = g.student_id), 0)::BIGINT AS ch
  FROM grades g CROSS JOIN (SELECT unnest([0, 10, 20, 30, 50])::INTEGER AS penalty_pct) r
)
