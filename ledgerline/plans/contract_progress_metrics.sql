-- Documented scorecard extras at today's date.
WITH cyc AS (
    SELECT contract_id,
           count(*) FILTER (WHERE payment_date IS NOT NULL AND payment_timing IN ('on-time', 'grace_period')) AS q,
           count(*) FILTER (WHERE payment_date IS NULL AND due_date < current_date) AS o
    FROM fct_billing_cycle GROUP BY contract_id
),
worst AS (SELECT contract_id, max(days_overdue) AS w FROM contract_status_historical
          WHERE snapshot_date <= current_date GROUP BY contract_id)
SELECT s.contract_id,
       CAST(round(CAST(s.cycles_paid AS DECIMAL(20,6)) * 100 / s.total_billing_cycles, 2) AS DECIMAL(5,2)) AS percent_paid,
       CAST(CASE WHEN s.cycles_paid > 0 THEN round(CAST(s.ontime_payments AS DECIMAL(20,8)) / s.cycles_paid, 4) END AS DECIMAL(5,4)) AS on_time_payment_rate,
       CAST(coalesce(cyc.q, 0) AS BIGINT) AS incentive_qualifying_payments,
       CAST(current_date - s.last_payment_date AS INTEGER) AS days_since_last_payment,
       CAST(greatest(s.days_overdue, coalesce(worst.w, s.days_overdue)) AS INTEGER) AS max_days_overdue,
       CAST(coalesce(cyc.o, 0) AS BIGINT) AS overdue_cycle_count
FROM contract_status_current s LEFT JOIN cyc ON s.contract_id = cyc.contract_id
LEFT JOIN worst ON s.contract_id = worst.contract_id
