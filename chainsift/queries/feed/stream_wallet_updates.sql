-- uses: accepted_messages
WITH totals AS (
    SELECT message_id, received_at, hash, from_address, count(*) OVER so_far AS transaction_count,
           sum(value) OVER so_far AS total_volume,
           count(*) FILTER (status = 1) OVER so_far / transaction_count AS success_rate,
           count(*) FILTER (is_high_gas) OVER so_far / transaction_count AS high_gas_share,
           count(DISTINCT nullif(to_address, '')) OVER so_far AS recipients
    FROM accepted_messages WHERE from_address <> ''
    WINDOW so_far AS (PARTITION BY from_address ORDER BY received_at, message_id)
)
SELECT message_id, from_address AS wallet_address,
       0.3 * least(total_volume::DOUBLE / 1000, 1) + 0.25 * success_rate + 0.2 * least(transaction_count / 100, 1)
           + 0.15 * least(recipients / 50, 1) + 0.1 * high_gas_share AS score,
       transaction_count, total_volume, success_rate, hash AS trigger_transaction, received_at AS alert_time
FROM totals
WHERE round(score, 9) > 0.8
