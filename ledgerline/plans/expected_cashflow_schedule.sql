-- Unpaid cycles still to fall due after today, on contracts not lost.
SELECT strftime(f.due_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS cycles,
       CAST(count(DISTINCT f.contract_id) AS BIGINT) AS contracts, CAST(sum(f.expected_amount) AS DECIMAL(22,2)) AS amount
FROM fct_billing_cycle f JOIN contract_status_current s ON f.contract_id = s.contract_id
WHERE f.payment_date IS NULL AND f.due_date > current_date AND s.contract_status <> 'lost'
GROUP BY 1
