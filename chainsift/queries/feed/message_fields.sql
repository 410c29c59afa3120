-- Each topic message that is a JSON object, with maps of its text fields and of its numbers as they were written.
-- DuckDB reads fractions as doubles, so numbers are cut from the text, once nested lists are taken out of it.
WITH objects AS (
    SELECT *, json_keys(payload) AS names, regexp_replace(payload, '\[[^\]]*\]', '[]', 'g') AS outline
    FROM (SELECT 'transactions' AS feed, message_id, received_at, payload FROM transaction_feed
          UNION ALL SELECT 'alerts', message_id, received_at, payload FROM alert_feed
          UNION ALL SELECT 'wallets', message_id, received_at, payload FROM wallet_update_feed)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
)
SELECT feed, message_id, received_at, payload, names,
       map(names, [CASE WHEN json_type(payload, name) = 'VARCHAR' THEN payload ->> name END FOR name IN names])
           AS texts,
       map(regexp_extract_all(outline, '"(\w+)"\s*:\s*-?[0-9]', 1),
           regexp_extract_all(outline, '"\w+"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)) AS numbers
FROM objects
