-- Contracts whose keyed-in end date differs from start plus plan length.
SELECT contract_id, stored_end, computed_end, CAST(stored_end - computed_end AS INTEGER) AS diff_days FROM (
    SELECT c.contract_id, c.end_date AS stored_end,
           CAST(c.start_date + CAST(30 * d.deal_duration AS INTEGER) AS DATE) AS computed_end
    FROM stg_contracts c JOIN stg_deals d ON c.deal_id = d.deal_id)
WHERE stored_end IS NOT NULL AND computed_end IS NOT NULL AND stored_end <> computed_end
