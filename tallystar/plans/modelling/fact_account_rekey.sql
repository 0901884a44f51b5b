WITH sides AS (
    SELECT transaction_key, calendar_date, unnest(['ORIG', 'DEST']) AS side,
        unnest([orig_account_key, dest_account_key]) AS stored_account_key
    FROM fact_transaction JOIN dim_date USING (date_key)
)
SELECT sides.*, (
    SELECT arg_max(valid.account_key, valid.effective_from_date) FROM dim_account valid
    WHERE valid.account_id = named.account_id
        AND valid.effective_from_date <= calendar_date AND calendar_date < valid.effective_to_date
) AS valid_account_key
FROM sides JOIN dim_account named ON named.account_key = stored_account_key
WHERE valid_account_key <> stored_account_key
