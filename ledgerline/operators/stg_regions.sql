-- Staged regions: key renamed, name untouched.
SELECT CAST(id AS BIGINT) AS region_id, region_name FROM regions
