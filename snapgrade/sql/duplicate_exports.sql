SELECT g.course_code, g.snapshot_time, list_sort(list(g.file_name)) AS files,
  count(DISTINCT c.content) = 1 AS same_content
FROM pgood g
JOIN (
  SELECT file_name, list_sort(list(DISTINCT cells::VARCHAR)) AS content FROM pl GROUP BY file_name
) c ON c.file_name = g.file_name
GROUP BY g.course_code, g.snapshot_time
HAVING count(*) >= 2
