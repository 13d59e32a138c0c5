-- Scorecard under the documented rules at today's date.
WITH per AS (
    SELECT contract_id, count(*) AS total_billing_cycles,
           count(*) FILTER (WHERE paid_date <= current_date) AS cycles_paid,
           count(*) FILTER (WHERE paid_date IS NULL OR paid_date > current_date) AS cycles_unpaid,
           min(due_date) FILTER (WHERE paid_date IS NULL OR paid_date > current_date) AS next_due_date
    FROM cycle_cash_allocation GROUP BY contract_id
),
cash AS (SELECT contract_id, sum(amount) AS paid FROM cash_rows WHERE payment_date <= current_date GROUP BY 1),
j AS (
    SELECT per.*, d.cost_price, c.start_date, d.deal_duration, lower(trim(c.contract_status)) AS stored,
           CAST(coalesce(cash.paid, 0) AS DECIMAL(22,2)) AS total_amount_paid,
           greatest(0, coalesce(current_date - per.next_due_date, 0)) AS overdue
    FROM per JOIN stg_contracts c ON per.contract_id = c.contract_id JOIN stg_deals d ON c.deal_id = d.deal_id
    LEFT JOIN cash ON per.contract_id = cash.contract_id
)
SELECT contract_id, CAST(total_billing_cycles AS BIGINT) AS total_billing_cycles, CAST(cycles_paid AS BIGINT) AS cycles_paid,
       CAST(cycles_unpaid AS BIGINT) AS cycles_unpaid, total_amount_paid,
       CAST(cost_price - total_amount_paid AS DECIMAL(22,2)) AS total_amount_outstanding, next_due_date,
       CAST(overdue AS INTEGER) AS days_overdue,
       CASE WHEN stored = 'repossessed' THEN 'retrieved' WHEN cycles_paid = total_billing_cycles THEN 'completed'
            WHEN current_date < next_due_date THEN 'enabled' ELSE 'locked' END AS system_status,
       CASE WHEN stored = 'repossessed' THEN 'retrieved' WHEN overdue >= 61 THEN 'lost'
            WHEN cycles_paid = total_billing_cycles AND current_date >= start_date + CAST(30 * deal_duration AS INTEGER) THEN 'owner'
            ELSE 'active' END AS contract_status,
       CASE WHEN overdue >= 61 THEN 'high_risk' WHEN overdue >= 31 THEN 'medium_risk' WHEN overdue >= 6 THEN 'low_risk'
            ELSE 'good_standing' END AS risk_category
FROM j
