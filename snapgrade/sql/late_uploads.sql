SELECT course_code, file_name, snapshot_time, first_uploaded_at, lag_hours, overtaken
FROM (
  SELECT u.course_code, u.file_name, u.snapshot_time, u.first_uploaded_at, u.lag_hours,
    (SELECT count(*) FROM ulag o WHERE o.course_code = u.course_code AND o.file_name <> u.file_name
       AND o.snapshot_time > u.snapshot_time AND o.first_uploaded_at < u.first_uploaded_at) AS overtaken
  FROM ulag u
) WHERE lag_hours > 48 OR overtaken > 0
