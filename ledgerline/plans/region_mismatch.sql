-- Contracts whose customer's region differs from the rep's.
SELECT c.id AS contract_id, CAST(cu.region_id AS BIGINT) AS customer_region_id, CAST(r.region_id AS BIGINT) AS rep_region_id,
       c.rep_id AS sales_rep_id
FROM contracts c JOIN customers cu ON c.customer_id = cu.id JOIN reps r ON c.rep_id = r.id
WHERE cu.region_id <> r.region_id
