-- First month end at which each contract was locked, completed, lost and owned.
SELECT contract_id, min(snapshot_date) AS first_snapshot,
       min(snapshot_date) FILTER (WHERE system_status = 'locked') AS first_locked,
       min(snapshot_date) FILTER (WHERE system_status = 'completed') AS first_completed,
       min(snapshot_date) FILTER (WHERE contract_status = 'lost') AS first_lost,
       min(snapshot_date) FILTER (WHERE contract_status = 'owner') AS first_owner
FROM contract_status_historical GROUP BY contract_id
