SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id, a.activity, a.max_points,
  round_even(a.max_points * coalesce(try_cast(e.cells[a.col] AS DOUBLE), 0.0) / 100.0, 0)::BIGINT AS points
FROM enrolled e JOIN ract a ON a.roster_file = e.roster_file
