-- Time from start to first month end at 30+ days overdue, per cohort and plan.
WITH per AS (
    SELECT contract_id, min(contract_start_date) AS start, min(deal_id) AS deal_id,
           min(snapshot_date) FILTER (WHERE days_overdue >= 30) AS first_arrears
    FROM contract_status_historical GROUP BY contract_id
)
SELECT strftime(start, '%Y-%m') AS cohort, deal_id, CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(first_arrears) AS BIGINT) AS reached, CAST(avg(first_arrears - start) AS DOUBLE) AS mean_days_to_arrears
FROM per GROUP BY ALL
