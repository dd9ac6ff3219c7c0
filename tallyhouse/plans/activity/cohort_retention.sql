WITH weeks AS (
    SELECT DISTINCT account_id, date_trunc('week', event_time)::DATE AS week
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
), members AS (
    SELECT account_id, min(week) AS cohort_week FROM weeks GROUP BY account_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(*) AS n_active, cohort_size, count(*) / cohort_size AS retention
FROM weeks
JOIN members USING (account_id)
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
