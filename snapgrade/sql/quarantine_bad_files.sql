SELECT 'progress' AS kind, course_code, file_name, NULL::INTEGER AS line_no, reason FROM pverd WHERE reason IS NOT NULL
UNION ALL
SELECT 'roster', course_code, file_name, NULL::INTEGER, reason FROM rverd WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'roster', course_code, roster_file, line_no::INTEGER, 'bad_due_date' FROM rrows WHERE due_date IS NULL
