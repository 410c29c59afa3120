-- uses: period_scores
WITH runs AS (
    SELECT ends::DATE AS run_date, *,
           round(score, 9) >= 0.8 AND total_volume >= 10000 AND success_rate >= 0.75 AND transaction_count >= 10
               AS qualifies
    FROM period_scores WHERE period = 'run'
)
SELECT run_date, from_address, transaction_count, total_volume, score,
       CASE WHEN qualifies
            THEN row_number() OVER (PARTITION BY run_date, qualifies ORDER BY round(score, 9) DESC, from_address)
       END AS rank
FROM runs
