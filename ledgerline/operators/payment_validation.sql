-- Rows per validation reason: all but one of identical rows are duplicates, the rest take their first failure.
WITH g AS (
    SELECT id, contract_id, deal_id, amount, payment_date, payment_method, payment_status, rep_id,
           last_payment_date, next_payment_date, created_at, count(*) AS n
    FROM payments GROUP BY ALL
),
r AS (
    SELECT g.n,
           CASE WHEN g.contract_id IS NULL THEN 'missing_contract'
                WHEN c.contract_id IS NULL THEN 'unknown_contract'
                WHEN g.payment_date IS NULL THEN 'missing_date'
                WHEN g.payment_date > CAST(g.created_at AS DATE) THEN 'future_date'
                WHEN d.deal_id IS NULL THEN 'unknown_plan'
                WHEN lower(trim(g.payment_status)) IS NULL
                     OR lower(trim(g.payment_status)) NOT IN ('settled', 'failed', 'pending', 'reversed') THEN 'bad_status'
                ELSE 'valid' END AS reason
    FROM g
    LEFT JOIN stg_contracts c ON g.contract_id = c.contract_id
    LEFT JOIN stg_deals d ON g.deal_id = d.deal_id
)
SELECT reason, CAST(sum(cnt) AS BIGINT) AS rows FROM (
    SELECT reason, 1 AS cnt FROM r
    UNION ALL
    SELECT 'duplicate', n - 1 FROM r WHERE n > 1
) GROUP BY reason
