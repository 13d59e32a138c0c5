-- Days from signup to first contract per customer.
SELECT cu.id AS customer_id, CAST(count(*) AS BIGINT) AS contracts, min(c.contract_start) AS first_start,
       CAST(min(c.contract_start) - cu.signup_date AS INTEGER) AS lag_days
FROM customers cu JOIN contracts c ON c.customer_id = cu.id GROUP BY cu.id, cu.signup_date
