-- The monthly history as an ordered listing: newest month first, then contract.
SELECT CAST(row_number() OVER (ORDER BY snapshot_date DESC, contract_id) AS BIGINT) AS position, snapshot_date,
       contract_id, cycles_paid, days_overdue, system_status, contract_status, risk_category
FROM contract_status_historical
