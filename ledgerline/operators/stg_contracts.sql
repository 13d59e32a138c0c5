-- Staged contracts, values unchanged.
SELECT id AS contract_id, customer_id, rep_id AS sales_rep_id, CAST(deal_id AS BIGINT) AS deal_id,
       contract_start AS start_date, contract_end AS end_date, system_id, contract_status
FROM contracts
