-- Contracts, balance and worst risk per customer at today's date.
SELECT customer_id, CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(*) FILTER (WHERE contract_status = 'active') AS BIGINT) AS open_contracts,
       CAST(coalesce(sum(total_amount_outstanding), 0) AS DECIMAL(22,2)) AS outstanding,
       ['good_standing', 'low_risk', 'medium_risk', 'high_risk'][max(CASE risk_category WHEN 'good_standing' THEN 1
            WHEN 'low_risk' THEN 2 WHEN 'medium_risk' THEN 3 WHEN 'high_risk' THEN 4 END)] AS worst_risk,
       max(days_overdue) AS max_days_overdue
FROM contract_status_current GROUP BY customer_id
