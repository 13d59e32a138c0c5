-- Contracts and commission per rep and acquisition month, with today's losses.
SELECT a.sales_rep_id, strftime(a.acquisition_month, '%Y-%m') AS month, max(a.sales_rep_fullname) AS sales_rep_fullname,
       CAST(count(*) AS BIGINT) AS contracts_acquired, CAST(sum(a.commission_amount) AS DECIMAL(22,0)) AS commission_total,
       CAST(count(*) FILTER (WHERE s.contract_status = 'lost') AS BIGINT) AS lost_now,
       CAST(count(*) FILTER (WHERE s.risk_category IN ('medium_risk', 'high_risk')) AS BIGINT) AS at_risk_now
FROM contract_acq a LEFT JOIN contract_status_current s ON a.contract_id = s.contract_id
GROUP BY ALL
