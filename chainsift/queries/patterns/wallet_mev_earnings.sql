-- uses: arbitrage_transactions, sandwich_sequences, value_token_transfers, liquidation_patterns
WITH extracted(wallet_address, strategy, hashes) AS (
    SELECT from_address, 'arbitrage', [hash] FROM arbitrage_transactions
    UNION ALL
    SELECT attacker, 'sandwich', [front_hash, back_hash] FROM sandwich_sequences
), legs AS (
    SELECT DISTINCT wallet_address, strategy, unnest(hashes) AS hash FROM extracted
), tokens AS (
    SELECT wallet_address, strategy, sum(value_eth) FILTER (to_address = wallet_address) AS received,
           sum(value_eth) FILTER (from_address = wallet_address) AS sent, count(*) - count(value_eth) AS unvalued
    FROM legs JOIN value_token_transfers USING (hash)
    WHERE from_address <> to_address AND wallet_address IN (from_address, to_address)
    GROUP BY ALL
), spent AS (
    SELECT wallet_address, strategy, sum(if(to_address = wallet_address, 0, value))::DOUBLE AS paid,
           sum(gas_price::HUGEINT * gas_used)::DECIMAL(38, 0) * 0.000000000000000001 AS gas_spent
    FROM legs JOIN distinct_transactions USING (hash)
    GROUP BY ALL
), earned AS (
    SELECT wallet_address, strategy, extractions, coalesce(received, 0) AS revenue, coalesce(sent, 0) + paid AS cost,
           coalesce(unvalued, 0) AS unvalued_transfers, gas_spent
    FROM (SELECT wallet_address, strategy, count(*) AS extractions FROM extracted GROUP BY ALL)
    JOIN spent USING (wallet_address, strategy)
    LEFT JOIN tokens USING (wallet_address, strategy)
    UNION ALL
    SELECT wallet_address, 'liquidation', liquidations, tokens_received, tokens_sent, unvalued_transfers, gas_spent
    FROM liquidation_patterns
)
SELECT *, revenue - cost - gas_spent::DOUBLE AS profit FROM earned
