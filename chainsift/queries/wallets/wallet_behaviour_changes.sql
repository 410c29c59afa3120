-- uses: period_scores
SELECT from_address, coalesce(p.transaction_count, 0) AS previous_count,
       coalesce(c.transaction_count, 0) AS current_count,
       p.score AS previous_score, c.score AS current_score,
       CASE WHEN previous_count = 0 THEN 'appeared'
            WHEN current_count = 0 THEN 'vanished'
            WHEN round(c.score - p.score, 9) > 0.1 THEN 'rising'
            WHEN round(c.score - p.score, 9) < -0.1 THEN 'falling'
            ELSE 'steady' END AS trend
FROM (SELECT * FROM period_scores WHERE period = 'previous') p
FULL JOIN (SELECT * FROM period_scores WHERE period = 'current') c USING (from_address)
WHERE previous_count >= 10 OR current_count >= 10
