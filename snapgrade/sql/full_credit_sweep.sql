SELECT r.roster_file, t.threshold,
  count(*) FILTER (WHERE g.possible_points > 0 AND g.credit_h >= t.threshold * g.possible_points) AS full_credit
FROM (SELECT DISTINCT roster_file FROM grades) r
CROSS JOIN (SELECT unnest([50, 60, 70, 80, 90, 100]) AS threshold) t
JOIN grades g ON g.roster_file = r.roster_file
GROUP BY r.roster_file, t.threshold
