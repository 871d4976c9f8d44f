-- Shared definitions of the reading rules, over views named after the input tables.
-- Each query's file holds only its final SELECT; reference_sql() prefixes this.
pl AS (
  SELECT DISTINCT ON (file_name, line_no) course_code, file_name, line_no, cells FROM progress_lines
),
rl AS (
  SELECT DISTINCT ON (file_name, line_no) course_code, file_name, line_no, cells FROM roster_lines
),
hc0 AS (
  SELECT kind, course_code, file_name, unnest(cells) AS header, unnest(range(1, len(cells) + 1))::INTEGER AS position
  FROM (
    SELECT 'progress' AS kind, course_code, file_name, cells FROM pl WHERE line_no = 1
    UNION ALL
    SELECT 'roster' AS kind, course_code, file_name, cells FROM rl WHERE line_no = 1
  )
),
hc1 AS (
  SELECT *, replace(lower(header), ' ', '_') AS normalized FROM hc0
),
hc AS (
  SELECT *,
    CASE WHEN contains(normalized, 'total') THEN 'subtotal'
         WHEN starts_with(normalized, 'points_earned') OR starts_with(normalized, 'percent_grade') THEN 'precomputed'
         WHEN normalized IN ('last_name', 'first_name', 'primary_email', 'school_email', 'student_id') THEN 'key'
         WHEN normalized = 'due_date' THEN 'due_date'
         WHEN regexp_matches(normalized, '\((\d+)\)$') THEN 'activity'
         ELSE 'other' END AS role,
    CASE WHEN regexp_matches(normalized, '\((\d+)\)$') AND NOT contains(normalized, 'total')
              AND NOT starts_with(normalized, 'points_earned') AND NOT starts_with(normalized, 'percent_grade')
              AND normalized NOT IN ('last_name', 'first_name', 'primary_email', 'school_email', 'student_id', 'due_date')
         THEN try_cast(regexp_extract(normalized, '\((\d+)\)$', 1) AS INTEGER) END AS max_points
  FROM hc1
),
lay AS (
  SELECT kind, file_name, min(course_code) AS course_code,
    min(position) FILTER (WHERE normalized = 'last_name') AS p_ln,
    min(position) FILTER (WHERE normalized = 'first_name') AS p_fn,
    min(position) FILTER (WHERE normalized = 'primary_email') AS p_pe,
    min(position) FILTER (WHERE normalized = 'school_email') AS p_se,
    min(position) FILTER (WHERE normalized = 'student_id') AS p_si,
    min(position) FILTER (WHERE normalized = 'due_date') AS p_dd
  FROM hc GROUP BY kind, file_name
),
lay_ok AS (
  SELECT *, (p_ln IS NOT NULL AND p_fn IS NOT NULL AND p_pe IS NOT NULL AND p_se IS NOT NULL AND p_si IS NOT NULL) AS has_keys
  FROM lay
),
acts AS (
  SELECT kind, course_code, file_name, normalized AS activity, max_points, position, rnk::INTEGER AS rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, file_name ORDER BY position) AS rnk,
              row_number() OVER (PARTITION BY kind, file_name, normalized ORDER BY position) AS occ
    FROM hc WHERE role = 'activity'
  ) WHERE occ = 1
),
pfiles AS (
  SELECT file_name, min(course_code) AS course_code FROM progress_lines GROUP BY file_name
),
pname AS (
  SELECT course_code, file_name,
    regexp_extract(file_name, '^.*?(\d{4}-\d{2}-\d{2})_(\d{4})(_[^. %]*)?', 1) AS d,
    regexp_extract(file_name, '^.*?(\d{4}-\d{2}-\d{2})_(\d{4})(_[^. %]*)?', 2) AS hm,
    regexp_extract(file_name, '^.*?(\d{4}-\d{2}-\d{2})_(\d{4})(_[^. %]*)?', 3) AS zt
  FROM pfiles
),
pname2 AS (
  SELECT course_code, file_name,
    CASE WHEN d <> '' THEN try_strptime(d || ' ' || hm, '%Y-%m-%d %H%M') END AS local_time,
    CASE WHEN d <> '' AND zt <> '' THEN substr(zt, 2) END AS zone
  FROM pname
),
ptimes AS (
  SELECT n.course_code, n.file_name, n.zone,
    CASE WHEN n.local_time IS NULL THEN 'no_time'
         WHEN n.zone IS NOT NULL AND z.utc_offset_minutes IS NULL THEN 'unknown_zone' END AS problem,
    n.local_time - to_minutes(coalesce(z.utc_offset_minutes, 0)) AS t
  FROM pname2 n LEFT JOIN zone_offsets z ON z.zone = n.zone
),
ptimes2 AS (
  SELECT course_code, file_name, zone, CASE WHEN problem IS NULL THEN t END AS snapshot_time, problem FROM ptimes
),
pdata AS (
  SELECT l.course_code, l.file_name, l.line_no,
    coalesce(l.cells[y.p_ln], '') AS last_name,
    coalesce(l.cells[y.p_fn], '') AS first_name,
    coalesce(l.cells[y.p_pe], '') AS primary_email,
    coalesce(l.cells[y.p_se], '') AS school_email,
    coalesce(l.cells[y.p_si], '') AS student_id,
    l.cells
  FROM pl l JOIN lay_ok y ON y.kind = 'progress' AND y.file_name = l.file_name
  WHERE l.line_no > 1 AND y.has_keys
),
pdup AS (
  SELECT DISTINCT file_name FROM (
    SELECT file_name FROM pdata
    GROUP BY file_name, last_name, first_name, primary_email, school_email, student_id HAVING count(*) > 1
  )
),
pverd AS (
  SELECT f.course_code, f.file_name, t.snapshot_time,
    CASE WHEN NOT coalesce(y.has_keys, false) THEN 'no_header'
         WHEN t.problem IS NOT NULL THEN t.problem
         WHEN d.file_name IS NOT NULL THEN 'duplicate_key' END AS reason
  FROM pfiles f
  LEFT JOIN (SELECT file_name, has_keys FROM lay_ok WHERE kind = 'progress') y ON y.file_name = f.file_name
  LEFT JOIN ptimes2 t ON t.file_name = f.file_name
  LEFT JOIN pdup d ON d.file_name = f.file_name
),
pgood AS (
  SELECT course_code, file_name, snapshot_time FROM pverd WHERE reason IS NULL
),
pgl AS (
  SELECT d.*, g.snapshot_time FROM pdata d JOIN pgood g ON g.file_name = d.file_name
),
snap AS (
  SELECT l.course_code, l.file_name, l.snapshot_time, l.last_name, l.first_name, l.primary_email, l.school_email,
    l.student_id, a.activity, a.max_points,
    coalesce(try_cast(l.cells[a.position] AS DOUBLE), 0.0) AS pct,
    round_even(a.max_points * coalesce(try_cast(l.cells[a.position] AS DOUBLE), 0.0) / 100.0, 0)::BIGINT AS points
  FROM pgl l JOIN acts a ON a.kind = 'progress' AND a.file_name = l.file_name
),
incr AS (
  SELECT *, points - lag(points, 1, 0) OVER (
      PARTITION BY course_code, last_name, first_name, primary_email, school_email, student_id, activity
      ORDER BY snapshot_time, file_name) AS gain
  FROM snap
),
rfiles AS (
  SELECT file_name, min(course_code) AS course_code FROM roster_lines GROUP BY file_name
),
rdata AS (
  SELECT l.course_code, l.file_name, l.line_no,
    coalesce(l.cells[y.p_ln], '') AS last_name,
    coalesce(l.cells[y.p_fn], '') AS first_name,
    coalesce(l.cells[y.p_pe], '') AS primary_email,
    coalesce(l.cells[y.p_se], '') AS school_email,
    coalesce(l.cells[y.p_si], '') AS student_id,
    l.cells[y.p_dd] AS due_text,
    l.cells
  FROM rl l JOIN lay_ok y ON y.kind = 'roster' AND y.file_name = l.file_name
  WHERE l.line_no > 1 AND y.has_keys AND y.p_dd IS NOT NULL
),
rdup AS (
  SELECT DISTINCT file_name FROM (
    SELECT file_name FROM rdata
    GROUP BY file_name, last_name, first_name, primary_email, school_email, student_id HAVING count(*) > 1
  )
),
rverd AS (
  SELECT f.course_code, f.file_name,
    CASE WHEN NOT coalesce(y.has_keys AND y.p_dd IS NOT NULL, false) THEN 'no_header'
         WHEN d.file_name IS NOT NULL THEN 'duplicate_key' END AS reason
  FROM rfiles f
  LEFT JOIN (SELECT * FROM lay_ok WHERE kind = 'roster') y ON y.file_name = f.file_name
  LEFT JOIN rdup d ON d.file_name = f.file_name
),
rgood AS (
  SELECT course_code, file_name FROM rverd WHERE reason IS NULL
),
rrows AS (
  SELECT d.course_code, d.file_name AS roster_file, d.line_no, d.last_name, d.first_name, d.primary_email,
    d.school_email, d.student_id, d.cells,
    coalesce(
      timezone('UTC', try_strptime(d.due_text, ['%Y-%m-%d %I:%M %p %z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M %z'])),
      try_strptime(d.due_text, ['%Y-%m-%d %I:%M %p', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M'])
    ) AS due_date
  FROM rdata d JOIN rgood g ON g.file_name = d.file_name
),
enrolled AS (
  SELECT course_code, roster_file, last_name, first_name, primary_email, school_email, student_id, due_date, cells
  FROM rrows WHERE due_date IS NOT NULL
),
ract AS (
  SELECT g.course_code, a.file_name AS roster_file, a.activity, a.max_points, a.rank AS position, a.position AS col
  FROM acts a JOIN rgood g ON g.file_name = a.file_name WHERE a.kind = 'roster'
),
possible AS (
  SELECT g.course_code, g.file_name AS roster_file, count(a.activity)::INTEGER AS activities,
    coalesce(sum(a.max_points), 0)::BIGINT AS possible_points
  FROM rgood g LEFT JOIN ract a ON a.roster_file = g.file_name
  GROUP BY g.course_code, g.file_name
),
pol AS (
  SELECT g.course_code, g.file_name AS roster_file, p.policy_id,
    CASE WHEN p.policy_id IS NULL THEN 20 ELSE p.penalty_pct END::INTEGER AS penalty_pct,
    CASE WHEN p.policy_id IS NULL THEN 70 ELSE coalesce(p.full_grade_at, 100) END::INTEGER AS threshold
  FROM rgood g LEFT JOIN (
    SELECT * FROM grading_policies
    QUALIFY row_number() OVER (PARTITION BY roster_file ORDER BY updated_at DESC, policy_id DESC) = 1
  ) p ON p.roster_file = g.file_name
),
ledger AS (
  SELECT e.course_code, e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
    a.activity, a.max_points, i.file_name, i.snapshot_time, e.due_date,
    floor(date_diff('microsecond', e.due_date, i.snapshot_time) / 86400000000.0)::INTEGER AS days_late,
    i.points, i.gain
  FROM enrolled e
  JOIN ract a ON a.roster_file = e.roster_file
  JOIN incr i ON i.course_code = e.course_code AND i.last_name = e.last_name AND i.first_name = e.first_name
    AND i.primary_email = e.primary_email AND i.school_email = e.school_email AND i.student_id = e.student_id
    AND i.activity = a.activity
),
credit AS (
  SELECT l.*, p.penalty_pct, (l.gain * (100 - greatest(l.days_late, 0) * p.penalty_pct))::BIGINT AS credit_h
  FROM ledger l JOIN pol p ON p.roster_file = l.roster_file
),
graded AS (
  SELECT e.course_code, e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
    p.penalty_pct, p.threshold, n.possible_points, coalesce(c.ch, 0)::BIGINT AS credit_h
  FROM enrolled e
  LEFT JOIN (
    SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, sum(credit_h) AS ch
    FROM credit GROUP BY ALL
  ) c USING (roster_file, last_name, first_name, primary_email, school_email, student_id)
  JOIN possible n ON n.roster_file = e.roster_file
  JOIN pol p ON p.roster_file = e.roster_file
),
grades AS (
  SELECT course_code, roster_file, last_name, first_name, primary_email, school_email, student_id, penalty_pct,
    threshold, possible_points, credit_h / 100.0 AS credit_points,
    CASE WHEN possible_points > 0 THEN credit_h / possible_points::DOUBLE END AS total,
    CASE WHEN possible_points > 0 THEN
      CASE WHEN credit_h >= threshold * possible_points THEN 100.0 ELSE credit_h / possible_points::DOUBLE END END AS final,
    CASE WHEN possible_points > 0 THEN
      CASE WHEN credit_h >= threshold * possible_points THEN possible_points::DOUBLE ELSE credit_h / 100.0 END END AS final_pts,
    credit_h
  FROM graded
),
ulag AS (
  SELECT t.course_code, t.file_name, t.snapshot_time, count(*) AS uploads, min(u.uploaded_at) AS first_uploaded_at,
    max(u.uploaded_at) AS last_uploaded_at,
    date_diff('microsecond', t.snapshot_time, timezone('UTC', min(u.uploaded_at))) / 3600000000.0 AS lag_hours
  FROM ptimes2 t JOIN uploads u ON u.file_name = t.file_name AND u.kind = 'progress'
  WHERE t.snapshot_time IS NOT NULL
  GROUP BY t.course_code, t.file_name, t.snapshot_time
),
held AS (
  SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
    sum(round_even(a.max_points * coalesce(try_cast(e.cells[a.col] AS DOUBLE), 0.0) / 100.0, 0))::BIGINT AS held
  FROM enrolled e JOIN ract a ON a.roster_file = e.roster_file GROUP BY ALL
), firsts AS (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, snapshot_time, due_date FROM ledger
  QUALIFY row_number() OVER (PARTITION BY roster_file, last_name, first_name, primary_email, school_email, student_id ORDER BY snapshot_time, file_name) = 1
), written_credit AS (
  SELECT e.course_code, e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id,
    p.penalty_pct, p.threshold, n.possible_points,
    CASE WHEN f.snapshot_time IS NULL THEN 0 ELSE coalesce(h.held, 0) * (100 - greatest(
      floor(date_diff('microsecond', e.due_date, f.snapshot_time) / 86400000000.0)::INTEGER, 0) * p.penalty_pct) END::BIGINT AS credit_h
  FROM enrolled e
  LEFT JOIN held h USING (roster_file, last_name, first_name, primary_email, school_email, student_id)
  LEFT JOIN firsts f USING (roster_file, last_name, first_name, primary_email, school_email, student_id)
  JOIN possible n ON n.roster_file = e.roster_file
  JOIN pol p ON p.roster_file = e.roster_file
),
as_written AS (
  SELECT course_code, roster_file, last_name, first_name, primary_email, school_email, student_id, penalty_pct, threshold, possible_points, credit_h / 100.0 AS credit_points,
    CASE WHEN possible_points > 0 THEN credit_h / possible_points::DOUBLE END AS total,
    CASE WHEN possible_points > 0 THEN CASE WHEN credit_h >= threshold * possible_points THEN 100.0 ELSE credit_h / possible_points::DOUBLE END END AS final,
    CASE WHEN possible_points > 0 THEN CASE WHEN credit_h >= threshold * possible_points THEN possible_points::DOUBLE ELSE credit_h / 100.0 END END AS final_pts
  FROM written_credit
)
