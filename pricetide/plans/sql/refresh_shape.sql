-- Row and column counts of cards, price updates and their inner join on the card key.
SELECT 'cards' AS table_name, CAST(count(*) AS BIGINT) AS rows, 31 AS columns FROM cards
UNION ALL SELECT 'price_updates', CAST(count(*) AS BIGINT), 9 FROM price_updates
UNION ALL SELECT 'refreshed', CAST(count(*) AS BIGINT), 31
FROM cards c JOIN price_updates u ON c.dataset = u.dataset AND c.player_id = u.player_id
