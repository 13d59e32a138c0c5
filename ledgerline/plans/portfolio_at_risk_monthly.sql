-- Share of exposure at least 30, 60 and 90 days overdue, per month end.
WITH e AS (SELECT snapshot_date, days_overdue, coalesce(total_amount_outstanding, cost_price, 0) AS exposure
           FROM contract_status_historical)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS contracts, CAST(sum(exposure) AS DECIMAL(22,2)) AS exposure_total,
       CASE WHEN sum(exposure) <> 0 THEN CAST(sum(CASE WHEN days_overdue >= 30 THEN exposure ELSE 0 END) AS DOUBLE) / CAST(sum(exposure) AS DOUBLE) END AS par30,
       CASE WHEN sum(exposure) <> 0 THEN CAST(sum(CASE WHEN days_overdue >= 60 THEN exposure ELSE 0 END) AS DOUBLE) / CAST(sum(exposure) AS DOUBLE) END AS par60,
       CASE WHEN sum(exposure) <> 0 THEN CAST(sum(CASE WHEN days_overdue >= 90 THEN exposure ELSE 0 END) AS DOUBLE) / CAST(sum(exposure) AS DOUBLE) END AS par90
FROM e GROUP BY snapshot_date
