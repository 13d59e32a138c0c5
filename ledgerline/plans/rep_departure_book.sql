-- Books left by reps who have left, with status at today's date.
SELECT r.id AS rep_id, min(r.date_left) AS date_left, CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(s.contract_id) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE s.contract_status = 'active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE s.contract_status = 'lost') AS BIGINT) AS lost,
       CAST(coalesce(sum(s.total_amount_outstanding), 0) AS DECIMAL(22,2)) AS outstanding
FROM reps r JOIN contracts c ON c.rep_id = r.id LEFT JOIN contract_status_current s ON s.contract_id = c.id
WHERE r.date_left <= current_date GROUP BY r.id
