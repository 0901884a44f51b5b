WITH transfers AS (
    SELECT DISTINCT * FROM ledger
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
), windows AS (
    SELECT e.dest_id, e.step AS window_end_step, count(DISTINCT orig_id) AS senders,
        count(*) AS transfer_count, sum(amount) AS received_amount
    FROM (SELECT DISTINCT dest_id, step FROM transfers) e
    JOIN transfers t ON t.dest_id = e.dest_id AND t.step BETWEEN e.step - 23 AND e.step
    GROUP BY ALL
)
SELECT * FROM windows
WHERE senders >= 5
QUALIFY row_number() OVER (PARTITION BY dest_id ORDER BY senders DESC, window_end_step) = 1
