-- One row per payment id: latest load wins, then the greatest remaining columns (NULL lowest).
SELECT id, contract_id, CAST(deal_id AS BIGINT) AS deal_id, amount, payment_date, payment_method, payment_status,
       rep_id, last_payment_date, next_payment_date, CAST(created_at AS TIMESTAMP) AS created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, payment_status DESC NULLS LAST,
               amount DESC NULLS LAST, payment_date DESC NULLS LAST, contract_id DESC NULLS LAST,
               deal_id DESC NULLS LAST, payment_method DESC NULLS LAST, rep_id DESC NULLS LAST,
               last_payment_date DESC NULLS LAST, next_payment_date DESC NULLS LAST) AS rn
    FROM payments WHERE id IS NOT NULL
) WHERE rn = 1
