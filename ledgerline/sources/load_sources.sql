-- Rows read, loaded and rejected (key or a required column NULL) per source table.
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - rejected AS BIGINT) AS rows_loaded,
       CAST(rejected AS BIGINT) AS rows_rejected
FROM (
    SELECT 'regions' AS table_name, count(*) AS rows_read,
           count(*) FILTER (WHERE id IS NULL OR region_name IS NULL) AS rejected FROM regions
    UNION ALL SELECT 'reps', count(*), count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL
                                                         OR gender IS NULL OR exit_reason IS NULL) FROM reps
    UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL) FROM customers
    UNION ALL SELECT 'deals', count(*), count(*) FILTER (WHERE deal_id IS NULL OR monthly_payment IS NULL) FROM deals
    UNION ALL SELECT 'contracts', count(*), count(*) FILTER (WHERE id IS NULL OR system_id IS NULL) FROM contracts
    UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE id IS NULL OR amount IS NULL) FROM payments
)
