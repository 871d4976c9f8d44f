SELECT c.course_code, coalesce(p.files, 0) AS progress_files, coalesce(p.good, 0) AS good_progress_files,
  coalesce(r.files, 0) AS roster_files, coalesce(r.good, 0) AS good_roster_files,
  p.first_snapshot, p.last_snapshot, coalesce(k.learners, 0) AS learners, coalesce(e.enrolled, 0) AS enrolled
FROM (SELECT course_code FROM progress_lines UNION SELECT course_code FROM roster_lines) c
LEFT JOIN (
  SELECT course_code, count(*) AS files, count(*) FILTER (WHERE reason IS NULL) AS good,
    min(snapshot_time) FILTER (WHERE reason IS NULL) AS first_snapshot,
    max(snapshot_time) FILTER (WHERE reason IS NULL) AS last_snapshot
  FROM pverd GROUP BY course_code
) p ON p.course_code = c.course_code
LEFT JOIN (
  SELECT course_code, count(*) AS files, count(*) FILTER (WHERE reason IS NULL) AS good FROM rverd GROUP BY course_code
) r ON r.course_code = c.course_code
LEFT JOIN (
  SELECT course_code, count(DISTINCT (last_name, first_name, primary_email, school_email, student_id)) AS learners
  FROM pgl GROUP BY course_code
) k ON k.course_code = c.course_code
LEFT JOIN (SELECT course_code, count(*) AS enrolled FROM enrolled GROUP BY course_code) e ON e.course_code = c.course_code
