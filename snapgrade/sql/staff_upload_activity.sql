SELECT uploaded_by, count(*) AS uploads, count(*) FILTER (WHERE kind = 'progress') AS progress_uploads,
  count(*) FILTER (WHERE kind = 'roster') AS roster_uploads, count(DISTINCT file_name) AS files,
  count(DISTINCT course_code) AS courses, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
FROM uploads GROUP BY uploaded_by
