-- uses: validate_transactions
SELECT rule, count(hash) AS violations
FROM (VALUES ('gas_price_too_high'), ('value_too_low'), ('block_time_gap'), ('repeated_hash')) rules(rule)
LEFT JOIN validate_transactions USING (rule)
GROUP BY rule
UNION ALL
SELECT 'null_' || name, nulls
FROM (SELECT count(*) - count(COLUMNS(['hash', 'block_number', 'block_timestamp', 'from_address', 'value',
                                       'gas_price', 'gas_used', 'gas_limit', 'status']))
      FROM blockchain_transactions)
UNPIVOT (nulls FOR name IN (COLUMNS(*)))
