-- uses: block_entries
SELECT entry.hash, block_number, transaction_index, block_timestamp,
       lower(entry.from_address) AS from_address, coalesce(lower(entry.to_address), '') AS to_address,
       regexp_replace(lpad(entry.value_wei, 36, '0'), '(\d{18})$', '.\1')::DECIMAL(36, 18) AS value,
       entry.gas_price, entry.gas AS gas_limit, entry.input_data
FROM block_entries
WHERE entry.hash IS NOT NULL AND entry.from_address IS NOT NULL AND entry.gas_price IS NOT NULL
  AND entry.gas IS NOT NULL AND regexp_full_match(entry.value_wei, '[0-9]{1,36}')
