-- Compares every positive wallet with every negative one.
-- uses: label_wallets
WITH rated AS (
    SELECT label, coalesce(score, 0) AS score FROM label_wallets JOIN wallet_features USING (from_address)
)
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM rated p JOIN rated n ON p.label > n.label) AS auc
FROM rated
