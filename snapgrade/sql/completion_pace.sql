, pace_times AS (
  SELECT DISTINCT roster_file, last_name, first_name, primary_email, school_email, student_id, snapshot_time AS t FROM ledger
), pace_done AS (
  SELECT c.roster_file, c.last_name, c.first_name, c.primary_email, c.school_email, c.student_id, min(c.t) AS finished_at
  FROM (
    SELECT t.roster_file, t.last_name, t.first_name, t.primary_email, t.school_email, t.student_id, t.t,
      count(*) FILTER (WHERE (SELECT arg_max(l.points, (l.snapshot_time, l.file_name)) FROM ledger l
          WHERE l.roster_file = t.roster_file AND l.last_name = t.last_name AND l.first_name = t.first_name
            AND l.primary_email = t.primary_email AND l.school_email = t.school_email AND l.student_id = t.student_id
            AND l.activity = a.activity AND l.snapshot_time <= t.t) >= a.max_points) AS done,
      count(*) AS activities
    FROM pace_times t JOIN ract a ON a.roster_file = t.roster_file
    GROUP BY ALL
  ) c WHERE c.done = c.activities
  GROUP BY ALL
), pace_start AS (
  SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, min(snapshot_time) AS started_at
  FROM ledger WHERE gain > 0 GROUP BY ALL
)
SELECT e.roster_file, e.last_name, e.first_name, e.primary_email, e.school_email, e.student_id, e.due_date,
  s.started_at, d.finished_at,
  date_diff('microsecond', s.started_at, d.finished_at) / 86400000000.0 AS pace_days,
  d.finished_at > e.due_date AS finished_late
FROM enrolled e
LEFT JOIN pace_start s ON s.roster_file = e.roster_file AND s.last_name = e.last_name AND s.first_name = e.first_name
  AND s.primary_email = e.primary_email AND s.school_email = e.school_email AND s.student_id = e.student_id
LEFT JOIN pace_done d ON d.roster_file = e.roster_file AND d.last_name = e.last_name AND d.first_name = e.first_name
  AND d.primary_email = e.primary_email AND d.school_email = e.school_email AND d.student_id = e.student_id
