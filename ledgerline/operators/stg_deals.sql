-- Staged price plans with the analytics column names.
SELECT CAST(deal_id AS BIGINT) AS deal_id, plan_type AS plan, CAST(signup_amount AS DECIMAL(12,2)) AS setup_amount,
       CAST(total_cost AS DECIMAL(12,2)) AS cost_price, CAST(monthly_payment AS DECIMAL(12,2)) AS monthly_payment,
       CAST(duration_months AS INTEGER) AS deal_duration, CAST(warranty_period_months AS INTEGER) AS warranty_duration
FROM deals
