-- Violations of the history's counting laws.
SELECT 'count_sum' AS "check", contract_id, snapshot_date FROM contract_status_historical
WHERE cycles_paid + cycles_unpaid <> total_billing_cycles
UNION ALL
SELECT 'paid_decrease', contract_id, snapshot_date FROM (
    SELECT contract_id, snapshot_date, cycles_paid,
           lag(cycles_paid) OVER (PARTITION BY contract_id ORDER BY snapshot_date) AS prev
    FROM contract_status_historical) WHERE cycles_paid < prev
