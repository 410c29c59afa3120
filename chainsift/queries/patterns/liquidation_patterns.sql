-- uses: usable_quotes
WITH calls AS (
    SELECT DISTINCT * FROM lending_transactions
), logged AS (
    SELECT hash, block_timestamp, lower(log.address) AS emitter, lower(log.topics[1]) AS topic,
           lower(log.topics[2]) AS first_party, lower(log.topics[3]) AS second_party, lower(log.log_data) AS amount
    FROM (SELECT hash, block_timestamp, unnest(logs) AS log FROM calls)
), events AS (
    SELECT hash, count(*) AS events, list(first_party) AS borrowers
    FROM logged SEMI JOIN lending_markets ON lower(market) = emitter AND lower(liquidation_topic) = topic
    GROUP BY hash
), attempts AS (
    SELECT * FROM calls LEFT JOIN events USING (hash)
    WHERE events > 0 OR EXISTS (
        FROM lending_markets
        WHERE lower(market) = lower(to_address) AND lower(liquidation_method) = lower(input_data[:10])
    )
), priced AS (
    SELECT hash, '0x' || right(first_party, 40) AS giver, '0x' || right(second_party, 40) AS taker,
           list_reduce([strpos('123456789abcdef', digit)::DOUBLE FOR digit IN string_split(amount[3:], '')],
                       lambda total, digit: total * 16 + digit) / pow(10, decimals) * price_eth AS worth
    FROM logged ASOF LEFT JOIN usable_quotes ON quoted_token = emitter AND quoted_at <= block_timestamp
    WHERE emitter IS NOT NULL AND topic = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
      AND regexp_full_match(first_party || second_party || amount, '(0x[0-9a-f]{64}){2}0x[0-9a-f]{1,64}')
), tokens AS (
    SELECT from_address, sum(worth) FILTER (taker = from_address AND worth < 1e18) AS received,
           sum(worth) FILTER (giver = from_address AND worth < 1e18) AS sent,
           count(*) FILTER (worth IS NULL OR worth >= 1e18) AS unvalued
    FROM attempts JOIN priced USING (hash)
    WHERE status = 1 AND giver <> taker AND from_address IN (giver, taker)
    GROUP BY ALL
)
SELECT from_address AS wallet_address, count(*) AS attempts, count(*) FILTER (status <> 1) AS failed_attempts,
       sum(if(status = 1, coalesce(events, 1), 0))::BIGINT AS liquidations,
       coalesce(list_unique(flatten(list(borrowers) FILTER (status = 1))), 0)::BIGINT AS borrowers,
       coalesce(min(received), 0) AS tokens_received, coalesce(min(sent), 0) AS tokens_sent,
       coalesce(min(unvalued), 0) AS unvalued_transfers,
       sum(gas_price::HUGEINT * gas_used)::DECIMAL(38, 0) * 0.000000000000000001 AS gas_spent,
       tokens_received - tokens_sent - gas_spent::DOUBLE AS profit
FROM attempts LEFT JOIN tokens USING (from_address)
GROUP BY from_address
