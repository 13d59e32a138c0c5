-- The 100 contracts with the most payment rows.
SELECT CAST(row_number() OVER (ORDER BY payments DESC, contract_id) AS INTEGER) AS rank, contract_id, payments, amount
FROM (SELECT contract_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
      FROM payments WHERE contract_id IS NOT NULL GROUP BY contract_id)
ORDER BY payments DESC, contract_id LIMIT 100
