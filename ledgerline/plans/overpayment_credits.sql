-- Contracts credited with more cycles than their plan has.
SELECT l.contract_id, CAST(count(*) FILTER (WHERE l.payment_rank > d.deal_duration) AS BIGINT) AS surplus_cycles,
       CAST(max(l.total_paid) AS DECIMAL(22,2)) AS total_paid, min(d.cost_price) AS cost_price,
       CAST(max(l.total_paid) - min(d.cost_price) AS DECIMAL(22,2)) AS surplus_amount
FROM payment_log l JOIN stg_contracts c ON l.contract_id = c.contract_id JOIN stg_deals d ON c.deal_id = d.deal_id
GROUP BY l.contract_id
HAVING count(*) FILTER (WHERE l.payment_rank > d.deal_duration) > 0
