-- Keyed-in status against the computed business status at today's date.
SELECT coalesce(lower(trim(c.contract_status)), 'active') AS stored, s.contract_status AS computed,
       CAST(count(*) AS BIGINT) AS contracts,
       coalesce(lower(trim(c.contract_status)), 'active') = s.contract_status AS agree
FROM stg_contracts c JOIN contract_status_current s ON c.contract_id = s.contract_id GROUP BY 1, 2
