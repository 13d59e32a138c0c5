-- Raw sources against the schema's keys, references, unique emails and required columns.
WITH pk AS (
    SELECT 'regions' AS t, 'id' AS c, (SELECT count(*) FROM regions WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM regions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS v
    UNION ALL SELECT 'reps', 'id', (SELECT count(*) FROM reps WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM reps WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'customers', 'id', (SELECT count(*) FROM customers WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'deals', 'deal_id', (SELECT count(*) FROM deals WHERE deal_id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM deals WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'contracts', 'id', (SELECT count(*) FROM contracts WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM contracts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'payments', 'id', (SELECT count(*) FROM payments WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0)
),
fk AS (
    SELECT 'reps' AS t, 'region_id' AS c, (SELECT count(*) FROM reps x WHERE region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.id = x.region_id)) AS v
    UNION ALL SELECT 'customers', 'region_id', (SELECT count(*) FROM customers x WHERE region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.id = x.region_id))
    UNION ALL SELECT 'customers', 'rep_id', (SELECT count(*) FROM customers x WHERE rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps p WHERE p.id = x.rep_id))
    UNION ALL SELECT 'contracts', 'customer_id', (SELECT count(*) FROM contracts x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = x.customer_id))
    UNION ALL SELECT 'contracts', 'rep_id', (SELECT count(*) FROM contracts x WHERE rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps p WHERE p.id = x.rep_id))
    UNION ALL SELECT 'contracts', 'deal_id', (SELECT count(*) FROM contracts x WHERE deal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deals p WHERE p.deal_id = x.deal_id))
    UNION ALL SELECT 'payments', 'contract_id', (SELECT count(*) FROM payments x WHERE contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts p WHERE p.id = x.contract_id))
    UNION ALL SELECT 'payments', 'deal_id', (SELECT count(*) FROM payments x WHERE deal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deals p WHERE p.deal_id = x.deal_id))
    UNION ALL SELECT 'payments', 'rep_id', (SELECT count(*) FROM payments x WHERE rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reps p WHERE p.id = x.rep_id))
),
uq AS (
    SELECT 'reps' AS t, 'email' AS c, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM reps WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), 0) AS v
    UNION ALL SELECT 'customers', 'email', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), 0)
),
nn AS (
    SELECT 'regions' AS t, 'region_name' AS c, (SELECT count(*) FROM regions WHERE region_name IS NULL) AS v
    UNION ALL SELECT 'reps', 'first_name', (SELECT count(*) FROM reps WHERE first_name IS NULL)
    UNION ALL SELECT 'reps', 'last_name', (SELECT count(*) FROM reps WHERE last_name IS NULL)
    UNION ALL SELECT 'reps', 'gender', (SELECT count(*) FROM reps WHERE gender IS NULL)
    UNION ALL SELECT 'reps', 'exit_reason', (SELECT count(*) FROM reps WHERE exit_reason IS NULL)
    UNION ALL SELECT 'customers', 'first_name', (SELECT count(*) FROM customers WHERE first_name IS NULL)
    UNION ALL SELECT 'customers', 'last_name', (SELECT count(*) FROM customers WHERE last_name IS NULL)
    UNION ALL SELECT 'deals', 'monthly_payment', (SELECT count(*) FROM deals WHERE monthly_payment IS NULL)
    UNION ALL SELECT 'contracts', 'system_id', (SELECT count(*) FROM contracts WHERE system_id IS NULL)
    UNION ALL SELECT 'payments', 'amount', (SELECT count(*) FROM payments WHERE amount IS NULL)
)
SELECT t AS table_name, 'primary_key' AS constraint_type, c AS column_name, CAST(v AS BIGINT) AS violations FROM pk
UNION ALL SELECT t, 'foreign_key', c, CAST(v AS BIGINT) FROM fk
UNION ALL SELECT t, 'unique', c, CAST(v AS BIGINT) FROM uq
UNION ALL SELECT t, 'not_null', c, CAST(v AS BIGINT) FROM nn
