-- Runs of unchanged labels per contract.
WITH f AS (
    SELECT *, CASE WHEN lag(system_status) OVER w IS NOT DISTINCT FROM system_status
                    AND lag(contract_status) OVER w IS NOT DISTINCT FROM contract_status
                    AND lag(risk_category) OVER w IS NOT DISTINCT FROM risk_category
                    AND lag(snapshot_date) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
    FROM contract_status_historical WINDOW w AS (PARTITION BY contract_id ORDER BY snapshot_date)
),
r AS (SELECT *, sum(chg) OVER (PARTITION BY contract_id ORDER BY snapshot_date) AS run FROM f),
g AS (SELECT contract_id, run, min(snapshot_date) AS valid_from, min(system_status) AS system_status,
             min(contract_status) AS contract_status, min(risk_category) AS risk_category FROM r GROUP BY contract_id, run)
SELECT contract_id, valid_from, lead(valid_from) OVER (PARTITION BY contract_id ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY contract_id ORDER BY run) IS NULL AS is_current,
       system_status, contract_status, risk_category
FROM g
