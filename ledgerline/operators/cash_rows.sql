-- Settled, dated, deduplicated cash.
SELECT * FROM payment_dedup WHERE payment_date IS NOT NULL AND lower(trim(payment_status)) = 'settled'
