-- Subscription contracts: cash received against credited and reported amounts.
WITH per AS (
    SELECT contract_id, CAST(count(payment_date) AS BIGINT) AS cycles_paid,
           CAST(coalesce(sum(expected_amount) FILTER (WHERE payment_date IS NOT NULL), 0) AS DECIMAL(22,2)) AS credited_value,
           CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(22,2)) AS reported_amount_paid
    FROM fct_billing_cycle WHERE deal_id = 2 GROUP BY contract_id
),
cash AS (
    SELECT p.contract_id, sum(p.amount) AS cash
    FROM stg_payments p JOIN stg_deals d ON p.deal_id = d.deal_id
    WHERE p.payment_date IS NOT NULL GROUP BY p.contract_id
)
SELECT per.contract_id, CAST(coalesce(cash.cash, 0) AS DECIMAL(22,2)) AS cash_received, cycles_paid, credited_value,
       reported_amount_paid, CAST(coalesce(cash.cash, 0) - credited_value AS DECIMAL(22,2)) AS difference
FROM per LEFT JOIN cash ON per.contract_id = cash.contract_id
