-- Staged payments whose status is settled after trimming and lower-casing.
SELECT * FROM stg_payments WHERE lower(trim(payment_status)) = 'settled'
