-- uses: token_movements
SELECT token, address, count(*) FILTER (is_inflow) AS transfers_in, count(*) FILTER (NOT is_inflow) AS transfers_out,
       coalesce((sum(amount) FILTER (is_inflow))::VARCHAR, '0') AS received,
       coalesce((sum(amount) FILTER (NOT is_inflow))::VARCHAR, '0') AS sent,
       (received::BIGNUM - sent::BIGNUM)::VARCHAR AS net
FROM token_movements
GROUP BY token, address
