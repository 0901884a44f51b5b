-- Applies the snapshots one at a time. The account keys are left out.
WITH RECURSIVE stored AS (
    SELECT account_id, effective_from_date AS start, effective_to_date AS finish,
        is_current_row = 1 AS is_current, struct_pack(
            account_class, activity_band, first_seen_step, last_seen_step, total_txn_count,
            total_txn_amount, sent_txn_count, received_txn_count
        ) AS state,
        effective_from_date = max(effective_from_date) OVER (PARTITION BY account_id) AS is_head
    FROM dim_account
), snapshots AS (
    SELECT account_id, as_of_date, struct_pack(
            account_class, activity_band, first_seen_step, last_seen_step, total_txn_count,
            total_txn_amount, sent_txn_count, received_txn_count
        ) AS state,
        row_number() OVER (PARTITION BY account_id ORDER BY as_of_date) AS turn
    FROM (SELECT DISTINCT * FROM account_snapshots)
), first_heads AS (
    SELECT account_id, 0::BIGINT AS turn, start, finish, is_current, state FROM stored WHERE is_head
    UNION ALL
    SELECT account_id, turn,
        least(as_of_date, DATE '2024-01-01' + floor((state.first_seen_step - 1) / 24)::INT),
        DATE '9999-12-31', true, state
    FROM snapshots ANTI JOIN stored USING (account_id) WHERE turn = 1
), heads AS (
    SELECT * FROM first_heads
    UNION ALL
    SELECT account_id, turn, if(opens, as_of_date, start), if(opens, DATE '9999-12-31', finish),
        opens OR is_current, state
    FROM (
        SELECT h.account_id, s.turn, as_of_date, start, finish, is_current,
            if(as_of_date > start, s.state, h.state) AS state,
            as_of_date > start AND (s.state.account_class IS DISTINCT FROM h.state.account_class
                OR s.state.activity_band IS DISTINCT FROM h.state.activity_band) AS opens
        FROM heads h JOIN snapshots s ON s.account_id = h.account_id AND s.turn = h.turn + 1
    )
), versions AS (
    SELECT account_id, start, coalesce(lead(start) OVER later, finish) AS finish,
        is_current AND lead(start) OVER later IS NULL AS is_current, state
    FROM (SELECT * FROM heads QUALIFY turn = max(turn) OVER (PARTITION BY account_id, start))
    WINDOW later AS (PARTITION BY account_id ORDER BY start)
    UNION ALL
    SELECT account_id, start, finish, is_current, state FROM stored WHERE NOT is_head
)
SELECT account_id, start AS effective_from_date, finish AS effective_to_date,
    is_current AS is_current_row, state.*
FROM versions
