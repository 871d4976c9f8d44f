, summary_cells AS (
  SELECT k.roster_file, k.last_name, k.first_name, k.primary_email, k.school_email, k.student_id, d.days_late,
    coalesce(s.gain_points, 0)::BIGINT AS gain_points
  FROM (SELECT DISTINCT roster_file, last_name, first_name, primary_email, school_email, student_id FROM ledger) k
  JOIN (SELECT DISTINCT roster_file, days_late FROM ledger) d ON d.roster_file = k.roster_file
  LEFT JOIN (
    SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, days_late, sum(gain) AS gain_points
    FROM ledger GROUP BY ALL
  ) s ON s.roster_file = k.roster_file AND s.last_name = k.last_name AND s.first_name = k.first_name
    AND s.primary_email = k.primary_email AND s.school_email = k.school_email AND s.student_id = k.student_id
    AND s.days_late = d.days_late
)
SELECT roster_file, false AS all_learners, last_name, first_name, primary_email, school_email, student_id, days_late,
  gain_points FROM summary_cells
UNION ALL
SELECT roster_file, false, last_name, first_name, primary_email, school_email, student_id, NULL::INTEGER,
  sum(gain_points)::BIGINT FROM summary_cells GROUP BY roster_file, last_name, first_name, primary_email, school_email, student_id
UNION ALL
SELECT roster_file, true, NULL, NULL, NULL, NULL, NULL, days_late, sum(gain_points)::BIGINT
FROM summary_cells GROUP BY roster_file, days_late
UNION ALL
SELECT roster_file, true, NULL, NULL, NULL, NULL, NULL, NULL::INTEGER, sum(gain_points)::BIGINT
FROM summary_cells GROUP BY roster_file
