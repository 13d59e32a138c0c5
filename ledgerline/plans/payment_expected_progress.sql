-- Subscription payments with running totals and expected cycle counts.
SELECT p.payment_id, p.contract_id, p.payment_date,
       CAST(CASE WHEN p.payment_date IS NOT NULL THEN sum(p.amount) OVER (PARTITION BY p.contract_id ORDER BY p.payment_date) END AS DECIMAL(22,2)) AS total_paid,
       d.monthly_payment,
       CAST(round(CAST(p.payment_date - c.start_date AS DECIMAL(18,6)) / 30 + 1, 6) AS DECIMAL(16,6)) AS expected_paid_months,
       CAST(round(CAST(last_day(p.payment_date) - c.start_date AS DECIMAL(18,6)) / 30 + 1, 6) AS DECIMAL(16,6)) AS expected_paid_months_month_end
FROM stg_payments p JOIN stg_deals d ON p.deal_id = d.deal_id JOIN stg_contracts c ON p.contract_id = c.contract_id
WHERE c.deal_id = 2
