-- Billed by the schedule against settled cash from scheduled contracts, per month.
WITH billed AS (
    SELECT strftime(due_date, '%Y-%m') AS month, sum(expected_amount) AS billed
    FROM fct_billing_cycle WHERE due_date IS NOT NULL GROUP BY 1
),
collected AS (
    SELECT strftime(payment_date, '%Y-%m') AS month, sum(amount) AS collected
    FROM cash_rows WHERE contract_id IN (SELECT contract_id FROM fct_billing_cycle) GROUP BY 1
)
SELECT coalesce(b.month, c.month) AS month, CAST(coalesce(billed, 0) AS DECIMAL(22,2)) AS billed,
       CAST(coalesce(collected, 0) AS DECIMAL(22,2)) AS collected,
       CAST(CASE WHEN coalesce(billed, 0) <> 0 THEN round(CAST(coalesce(collected, 0) AS DECIMAL(38,10)) / billed, 4) END
            AS DECIMAL(12,4)) AS efficiency
FROM billed b FULL JOIN collected c ON b.month = c.month
