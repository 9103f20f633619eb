WITH days AS (
    SELECT author_id, received_at::DATE AS day, min(received_at::DATE) OVER (PARTITION BY author_id) AS cohort_day
    FROM ${first_deliveries} WHERE author_id IS NOT NULL
), cohorts AS (
    SELECT cohort_day, count(DISTINCT author_id) AS cohort_size FROM days GROUP BY cohort_day
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later, count(DISTINCT author_id) AS active, cohort_size,
       active / cohort_size AS retention
FROM days JOIN cohorts USING (cohort_day) GROUP BY cohort_day, days_later, cohort_size
