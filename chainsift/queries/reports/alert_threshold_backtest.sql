-- uses: scored_transactions
WITH RECURSIVE raised AS MATERIALIZED (
    SELECT setting, from_address, block_timestamp, block_date
    FROM scored_transactions
    JOIN (VALUES ('loose', 0.5e0), ('default', 0.8e0), ('production', 0.85e0)) settings(setting, threshold)
      ON score >= threshold
), passes(setting, from_address, passed_at) AS (
    SELECT setting, from_address, min(block_timestamp) FROM raised GROUP BY ALL
    UNION ALL
    SELECT setting, from_address, min(block_timestamp)
    FROM passes JOIN raised USING (setting, from_address)
    WHERE epoch_us(block_timestamp) - epoch_us(passed_at) >= 3600000000
    GROUP BY ALL
), passed AS (
    SELECT setting, passed_at::DATE AS block_date, count(*) AS alerts FROM passes GROUP BY ALL
)
SELECT setting, block_date, count(*) AS raised_alerts, coalesce(max(alerts), 0) AS passed_alerts,
       count(DISTINCT from_address) AS wallets
FROM raised LEFT JOIN passed USING (setting, block_date)
GROUP BY setting, block_date
