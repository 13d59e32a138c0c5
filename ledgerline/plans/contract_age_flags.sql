-- Contract age, repossession and rep departure at today's date.
SELECT c.id AS contract_id, CAST(current_date - c.contract_start AS INTEGER) AS contract_age_days,
       lower(trim(c.contract_status)) AS stored_status,
       coalesce(lower(trim(c.contract_status)) = 'repossessed', false) AS is_repossessed,
       CASE WHEN r.id IS NULL THEN NULL ELSE coalesce(r.date_left <= current_date, false) END AS rep_has_left
FROM contracts c LEFT JOIN reps r ON c.rep_id = r.id
