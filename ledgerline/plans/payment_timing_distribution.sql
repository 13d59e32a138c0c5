-- Paid cycles per due month and timing label, with the lower median delay.
SELECT strftime(due_date, '%Y-%m') AS month, payment_timing, CAST(count(*) AS BIGINT) AS cycles,
       CAST(avg(days_from_due_date) AS DOUBLE) AS mean_days,
       CAST(quantile_disc(days_from_due_date, 0.5) AS INTEGER) AS median_days,
       CAST(min(days_from_due_date) AS INTEGER) AS min_days, CAST(max(days_from_due_date) AS INTEGER) AS max_days
FROM fct_billing_cycle WHERE payment_date IS NOT NULL AND due_date IS NOT NULL GROUP BY ALL
