SELECT g.roster_file, g.last_name, g.first_name, g.primary_email, g.school_email, g.student_id,
  g.final AS final_snapshots, a.final AS final_as_written, g.final - a.final AS difference
FROM grades g LEFT JOIN as_written a ON a.roster_file = g.roster_file AND a.last_name = g.last_name
  AND a.first_name = g.first_name AND a.primary_email = g.primary_email AND a.school_email = g.school_email
  AND a.student_id = g.student_id
