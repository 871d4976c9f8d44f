SELECT roster_file, last_name, first_name, primary_email, school_email, student_id, total,
  (rank() OVER (PARTITION BY roster_file ORDER BY credit_h DESC))::INTEGER AS rank,
  count(*) OVER (PARTITION BY roster_file) AS n,
  CASE WHEN count(*) OVER (PARTITION BY roster_file) = 1 THEN 1.0
       ELSE (count(*) OVER (PARTITION BY roster_file) - rank() OVER (PARTITION BY roster_file ORDER BY credit_h DESC))
            / (count(*) OVER (PARTITION BY roster_file) - 1.0) END AS percentile
FROM grades WHERE total IS NOT NULL
