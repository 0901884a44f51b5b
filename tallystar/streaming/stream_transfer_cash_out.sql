WITH used AS (SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)
SELECT t.transaction_key AS transfer_key, c.transaction_key AS cash_out_key, t.orig_id AS source_id,
    t.dest_id AS mule_id, t.amount, c.step - t.step AS elapsed_hours
FROM used t JOIN used c ON c.orig_id = t.dest_id AND c.amount = t.amount
WHERE t.type_code = 'TRANSFER' AND c.type_code = 'CASH_OUT' AND t.amount > 0
    AND c.step - t.step BETWEEN 0 AND 24
