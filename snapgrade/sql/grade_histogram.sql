SELECT course_code, roster_file, (floor(final / 10) * 10)::INTEGER AS bin, count(*) AS learners
FROM grades WHERE final IS NOT NULL GROUP BY ALL
