-- uses: accepted_messages
WITH firsts AS (
    SELECT * FROM accepted_messages
    WHERE score >= 0.8 AND hash IS NOT NULL AND block_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at, message_id) = 1
)
SELECT block_timestamp::DATE AS block_date, count(*) AS transaction_count,
       count(DISTINCT from_address) AS unique_wallets, sum(value) AS total_volume, avg(score) AS avg_score,
       count(*) FILTER (value > 1000 OR score = 1) AS critical_alerts,
       count(*) FILTER (value > 100 AND value <= 1000 AND score < 1) AS high_alerts
FROM firsts
GROUP BY ALL
