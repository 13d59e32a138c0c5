-- Serials installed on more than one contract.
SELECT system_id, CAST(count(*) AS BIGINT) AS contracts, list_sort(list_distinct(list(id))) AS contract_ids,
       min(contract_start) AS first_start, max(contract_start) AS last_start
FROM contracts GROUP BY system_id HAVING count(*) >= 2
