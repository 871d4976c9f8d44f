SELECT file_name, kind, min(course_code) AS course_code, count(*) AS uploads,
  count(DISTINCT uploaded_by) AS uploaders, min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
  date_diff('microsecond', min(uploaded_at), max(uploaded_at)) / 3600000000.0 AS span_hours
FROM uploads GROUP BY file_name, kind HAVING count(*) >= 2
