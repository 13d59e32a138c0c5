-- Staged customers: title-cased full name, renamed keys.
SELECT id AS customer_id,
       array_to_string(list_transform(
           regexp_extract_all(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda x: upper(x[1]) || lower(x[2:])), '') AS customer_fullname,
       email, phone_number, gender, CAST(region_id AS BIGINT) AS region_id, rep_id AS sales_rep_id, signup_date,
       CAST(created_at AS TIMESTAMP) AS created_at
FROM customers
