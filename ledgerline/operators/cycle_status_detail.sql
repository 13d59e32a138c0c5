-- Per billing cycle at today's date: paid, overdue or pending.
SELECT contract_id, cycle_number, sales_rep_id, due_date, payment_date,
       CASE WHEN payment_date IS NOT NULL THEN 'paid' WHEN due_date < current_date THEN 'overdue' ELSE 'pending' END AS cycle_status,
       CAST(CASE WHEN payment_date IS NULL AND due_date < current_date THEN current_date - due_date ELSE 0 END AS INTEGER) AS cycle_days_overdue,
       (payment_date IS NOT NULL AND payment_timing IN ('on-time', 'grace_period')) AS incentive_eligible
FROM fct_billing_cycle
