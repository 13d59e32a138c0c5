-- Transitions between risk categories from one month end to the next.
SELECT h.snapshot_date, coalesce(p.risk_category, 'new') AS from_category, h.risk_category AS to_category,
       CAST(count(*) AS BIGINT) AS contracts
FROM contract_status_historical h
LEFT JOIN contract_status_historical p
       ON p.contract_id = h.contract_id AND p.snapshot_date = last_day(h.snapshot_date - INTERVAL 1 MONTH)
GROUP BY ALL
