-- Start-month cohorts: share of billed cycles paid by months since start.
SELECT strftime(contract_start_date, '%Y-%m') AS cohort, deal_id,
       CAST((year(snapshot_date) * 12 + month(snapshot_date)) - (year(contract_start_date) * 12 + month(contract_start_date)) AS INTEGER) AS months_since_start,
       CAST(count(*) AS BIGINT) AS contracts, CAST(sum(cycles_paid) AS BIGINT) AS cycles_paid,
       CAST(sum(total_billing_cycles) AS BIGINT) AS cycles_total,
       CAST(sum(cycles_paid) AS DOUBLE) / CAST(sum(total_billing_cycles) AS DOUBLE) AS paid_share,
       CAST(count(*) FILTER (WHERE contract_status = 'lost') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS lost_share
FROM contract_status_historical GROUP BY ALL
