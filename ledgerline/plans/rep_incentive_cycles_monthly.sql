-- Paid cycles per rep and payment month, on time or within grace.
SELECT sales_rep_id, strftime(payment_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS paid_cycles,
       CAST(count(*) FILTER (WHERE payment_timing = 'on-time') AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE payment_timing = 'grace_period') AS BIGINT) AS grace,
       CAST(count(*) FILTER (WHERE payment_timing IN ('on-time', 'grace_period')) AS BIGINT) AS qualifying
FROM fct_billing_cycle WHERE payment_date IS NOT NULL GROUP BY ALL
