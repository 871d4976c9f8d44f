SELECT o.course_code, o.file_name, o.snapshot_time, a.activity
FROM (
  SELECT course_code, file_name, snapshot_time,
    lag(file_name) OVER w AS prev_file, lead(file_name) OVER w AS next_file
  FROM pgood WINDOW w AS (PARTITION BY course_code ORDER BY snapshot_time, file_name)
) o
JOIN acts a ON a.kind = 'progress' AND a.file_name = o.prev_file
JOIN acts b ON b.kind = 'progress' AND b.file_name = o.next_file AND b.activity = a.activity
WHERE NOT EXISTS (SELECT 1 FROM acts c WHERE c.kind = 'progress' AND c.file_name = o.file_name AND c.activity = a.activity)
