-- Settled cash applied to cycles in order: a cycle is paid the first day cumulative cash covers it.
WITH schedule AS (
    SELECT contract_id, cycle_number, due_date, expected_amount,
           sum(expected_amount) OVER (PARTITION BY contract_id ORDER BY cycle_number) AS need
    FROM fct_billing_cycle
),
daily AS (
    SELECT contract_id, payment_date, sum(amount) AS cash FROM cash_rows GROUP BY 1, 2
),
cum AS (
    SELECT contract_id, payment_date,
           sum(cash) OVER (PARTITION BY contract_id ORDER BY payment_date) AS cum,
           sum(cash) OVER (PARTITION BY contract_id) AS cum_all
    FROM daily
),
paid AS (
    SELECT s.contract_id, s.cycle_number, min(c.payment_date) AS paid_date
    FROM schedule s JOIN cum c ON s.contract_id = c.contract_id AND c.cum >= s.need
    GROUP BY 1, 2
),
totals AS (SELECT DISTINCT contract_id, cum_all FROM cum)
SELECT s.contract_id, CAST(s.cycle_number AS INTEGER) AS cycle_number, s.due_date, s.expected_amount, p.paid_date,
       CAST(least(s.expected_amount, greatest(0, coalesce(t.cum_all, 0) - (s.need - s.expected_amount))) AS DECIMAL(22,2)) AS allocated_amount,
       CAST(p.paid_date - s.due_date AS INTEGER) AS days_from_due_date
FROM schedule s
LEFT JOIN paid p ON s.contract_id = p.contract_id AND s.cycle_number = p.cycle_number
LEFT JOIN totals t ON s.contract_id = t.contract_id
