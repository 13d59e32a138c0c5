-- Point-in-time scorecard at today's date: only credits dated by then count.
WITH cm AS (
    SELECT contract_id, min(deal_id) AS deal_id, min(contract_start_date) AS start, min(deal_duration) AS duration,
           count(*) AS total_billing_cycles,
           count(*) FILTER (WHERE payment_date <= current_date) AS cycles_paid,
           count(*) FILTER (WHERE payment_date IS NULL OR payment_date > current_date) AS cycles_unpaid,
           min(cost_price) AS cost_price,
           max(total_paid) FILTER (WHERE payment_date <= current_date) AS total_amount_paid,
           count(*) FILTER (WHERE payment_date <= current_date AND payment_timing = 'on-time') AS ontime_payments,
           count(*) FILTER (WHERE payment_date <= current_date AND payment_timing IN ('grace_period', 'late')) AS late_payments,
           min(due_date) FILTER (WHERE payment_date <= current_date) AS last_due_date,
           max(payment_date) FILTER (WHERE payment_date <= current_date) AS last_payment_date,
           min(due_date) FILTER (WHERE payment_date IS NULL OR payment_date > current_date) AS next_due_date
    FROM fct_billing_cycle WHERE contract_start_date <= current_date GROUP BY contract_id
)
SELECT current_date AS as_of_date, contract_id, CAST(deal_id AS BIGINT) AS deal_id,
       CAST(total_billing_cycles AS BIGINT) AS total_billing_cycles, CAST(cycles_paid AS BIGINT) AS cycles_paid,
       CAST(cycles_unpaid AS BIGINT) AS cycles_unpaid, CAST(total_amount_paid AS DECIMAL(22,2)) AS total_amount_paid,
       CAST(cost_price - total_amount_paid AS DECIMAL(22,2)) AS total_amount_outstanding,
       CAST(ontime_payments AS BIGINT) AS ontime_payments, CAST(late_payments AS BIGINT) AS late_payments,
       last_due_date, last_payment_date, next_due_date,
       CAST(coalesce(current_date - next_due_date, 0) AS INTEGER) AS days_overdue,
       CASE WHEN total_billing_cycles = cycles_paid OR deal_id = 1 THEN 'completed'
            WHEN current_date < next_due_date THEN 'enabled' WHEN current_date >= next_due_date THEN 'locked'
            ELSE 'unknown' END AS system_status,
       CASE WHEN current_date - next_due_date >= 90 THEN 'lost' WHEN deal_id = 1 THEN 'owner'
            WHEN total_billing_cycles = cycles_paid AND current_date >= start + CAST(30 * duration AS INTEGER) THEN 'owner'
            ELSE 'active' END AS contract_status,
       CASE WHEN coalesce(current_date - next_due_date, 0) >= 61 THEN 'high_risk'
            WHEN coalesce(current_date - next_due_date, 0) >= 30 THEN 'medium_risk'
            WHEN coalesce(current_date - next_due_date, 0) >= 6 THEN 'low_risk' ELSE 'good_standing' END AS risk_category
FROM cm
