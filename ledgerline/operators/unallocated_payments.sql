-- Every payment row by how the paid-cycle log uses it.
SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM (
    SELECT p.amount,
           CASE WHEN c.contract_id IS NULL THEN 'no_contract'
                WHEN p.payment_date IS NULL THEN 'undated'
                WHEN d.deal_id IS NULL THEN 'untagged'
                WHEN c.deal_id = 1 THEN 'outright_contract'
                WHEN c.deal_id IS NULL OR c.deal_id <> 2 THEN 'other_plan'
                WHEN p.deal_id <> 2 THEN 'tag_mismatch'
                ELSE 'credited' END AS reason
    FROM payments p
    LEFT JOIN stg_contracts c ON p.contract_id = c.contract_id
    LEFT JOIN stg_deals d ON p.deal_id = d.deal_id
) GROUP BY reason
