-- uses: distinct_transactions, latest_balances, value_token_transfers
WITH moved AS (
    SELECT from_address, to_address, block_timestamp::DATE AS block_date,
           value_eth::VARCHAR::DECIMAL(38, 14) AS worth, (value_eth IS NULL)::INTEGER AS unvalued
    FROM value_token_transfers SEMI JOIN (FROM distinct_transactions WHERE status = 1) USING (hash)
    WHERE from_address <> to_address
), entries AS (
    SELECT from_address AS wallet_address, block_date, 0 AS received, if(status = 1, value, 0) AS sent,
           (gas_price::HUGEINT * gas_used)::DECIMAL(38, 0) * 0.000000000000000001 AS gas,
           0 AS tokens_in, 0 AS tokens_out, 0 AS unvalued
    FROM distinct_transactions
    UNION ALL
    SELECT to_address, block_date, value, 0, 0, 0, 0, 0
    FROM distinct_transactions WHERE status = 1 AND value > 0 AND to_address <> ''
    UNION ALL
    SELECT to_address, block_date, 0, 0, 0, coalesce(worth, 0), 0, unvalued FROM moved WHERE to_address <> ''
    UNION ALL
    SELECT from_address, block_date, 0, 0, 0, 0, coalesce(worth, 0), unvalued FROM moved WHERE from_address <> ''
), days AS (
    SELECT wallet_address, block_date AS date_recorded, sum(received) AS eth_received, sum(sent) AS eth_sent,
           sum(gas) AS gas_spent, sum(tokens_in)::DOUBLE AS tokens_received, sum(tokens_out)::DOUBLE AS tokens_sent,
           sum(unvalued)::BIGINT AS unvalued_transfers,
           sum(received - sent - gas)::VARCHAR::DOUBLE + sum(tokens_in - tokens_out)::VARCHAR::DOUBLE AS pnl_estimate
    FROM entries GROUP BY ALL
)
SELECT days.*, coalesce(b.balance, 0) AS balance, pnl_estimate / nullif(b.balance, 0)::DOUBLE AS return_on_balance
FROM days LEFT JOIN latest_balances b ON holder = lower(wallet_address)
