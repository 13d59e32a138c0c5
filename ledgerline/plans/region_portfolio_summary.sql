-- Portfolio per customer region at today's date.
SELECT d.region_id, max(d.region_name) AS region_name, CAST(count(*) AS BIGINT) AS contracts,
       CAST(coalesce(sum(s.total_amount_outstanding), 0) AS DECIMAL(22,2)) AS outstanding,
       CAST(count(*) FILTER (WHERE s.contract_status = 'active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE s.contract_status = 'owner') AS BIGINT) AS owner,
       CAST(count(*) FILTER (WHERE s.contract_status = 'lost') AS BIGINT) AS lost,
       CAST(avg(s.days_overdue) AS DOUBLE) AS avg_days_overdue
FROM contract_status_current s LEFT JOIN dim_contracts d ON s.contract_id = d.contract_id
GROUP BY d.region_id
