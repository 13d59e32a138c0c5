-- Contracts and balance by days-overdue bucket at today's date.
SELECT CASE WHEN days_overdue <= 0 THEN 'current' WHEN days_overdue <= 30 THEN '1-30' WHEN days_overdue <= 60 THEN '31-60'
            WHEN days_overdue <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(coalesce(total_amount_outstanding, cost_price)) AS DECIMAL(22,2)) AS outstanding,
       CAST(sum(cost_price) AS DECIMAL(22,2)) AS cost
FROM contract_status_current GROUP BY 1
