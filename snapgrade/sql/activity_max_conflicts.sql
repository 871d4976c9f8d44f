SELECT course_code, label, list_sort(list(DISTINCT max_points)) AS max_points_seen,
  count(DISTINCT kind || '/' || file_name) AS files
FROM (
  SELECT a.kind, a.course_code, a.file_name, regexp_extract(a.activity, '^(.*)\(\d+\)$', 1) AS label, a.max_points
  FROM acts a
  WHERE (a.kind = 'progress' AND a.file_name IN (SELECT file_name FROM pgood))
     OR (a.kind = 'roster' AND a.file_name IN (SELECT file_name FROM rgood))
)
GROUP BY course_code, label
HAVING count(DISTINCT max_points) >= 2
