SELECT course_code, activity, any_value(max_points) AS max_points, count(*) AS learners,
  count(*) FILTER (WHERE pct >= 100) AS completed, count(*) FILTER (WHERE pct >= 100) / count(*)::DOUBLE AS share
FROM (
  SELECT * FROM snap
  QUALIFY row_number() OVER (
    PARTITION BY course_code, last_name, first_name, primary_email, school_email, student_id, activity
    ORDER BY snapshot_time DESC, file_name DESC) = 1
) GROUP BY course_code, activity
