-- uses: label_wallets
WITH rated AS (
    SELECT label, if(score > 0.5, 1, 0) AS prediction FROM label_wallets JOIN wallet_features USING (from_address)
), classes AS (
    SELECT class::VARCHAR AS entry,
           coalesce((SELECT avg(if(label = class, 1, 0)) FROM rated WHERE prediction = class), 0) AS "precision",
           coalesce((SELECT avg(if(prediction = class, 1, 0)) FROM rated WHERE label = class), 0) AS recall,
           (SELECT count(*) FROM rated WHERE label = class) AS support
    FROM (VALUES (0), (1)) labels(class)
), figures AS (
    SELECT entry, "precision", recall, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           support
    FROM classes
), overall AS (
    SELECT coalesce(avg(if(label = prediction, 1, 0)), 0) AS accuracy, count(*) AS support FROM rated
)
SELECT * FROM figures
UNION ALL
SELECT 'accuracy', accuracy, accuracy, accuracy, support FROM overall
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM figures
UNION ALL
SELECT 'weighted avg', coalesce(sum(COLUMNS(['precision', 'recall', 'f1']) * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT
FROM figures
