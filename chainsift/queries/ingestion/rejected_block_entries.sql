-- uses: block_entries, flatten_blocks
SELECT block_number, transaction_index,
       CASE WHEN entry IS NULL THEN 'null_entry'
            WHEN entry.hash IS NULL THEN 'missing_hash'
            WHEN entry.from_address IS NULL THEN 'missing_from_address'
            WHEN entry.gas_price IS NULL THEN 'missing_gas_price'
            WHEN entry.gas IS NULL THEN 'missing_gas'
            WHEN entry.value_wei IS NULL THEN 'missing_value_wei'
            ELSE 'bad_value_wei' END AS reject_reason,
       block_timestamp::DATE AS block_date
FROM block_entries ANTI JOIN flatten_blocks USING (block_number, transaction_index)
