-- Settled cash per month, customer region and payment method.
SELECT strftime(p.payment_date, '%Y-%m') AS month, cu.region_id,
       coalesce(replace(lower(trim(p.payment_method)), ' ', '_'), 'unknown') AS method,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.amount) AS DECIMAL(22,2)) AS amount,
       CAST(count(DISTINCT p.contract_id) AS BIGINT) AS paying_contracts
FROM cash_rows p
LEFT JOIN stg_contracts c ON p.contract_id = c.contract_id
LEFT JOIN stg_customers cu ON c.customer_id = cu.customer_id
GROUP BY ALL
