WITH durations AS (
    SELECT processing_seconds AS seconds
    FROM (SELECT processing_seconds FROM alert_feed UNION ALL SELECT processing_seconds FROM wallet_update_feed)
    WHERE NOT isnan(processing_seconds)
)
SELECT bucket, (SELECT count(*) FROM durations WHERE seconds <= ltrim(bucket, '+')::DOUBLE) AS cumulative_count,
       (SELECT count(*) FROM durations) AS total_count,
       (SELECT coalesce(sum(seconds), 0) FROM durations) AS total_seconds
FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0', '7.5',
             '10.0', '+Inf']) buckets(bucket)
