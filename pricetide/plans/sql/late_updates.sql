-- Update rows loaded after a newer scrape of the same card had been loaded.
WITH rows AS (SELECT DISTINCT * FROM price_updates WHERE player_id IS NOT NULL),
newer AS (
    SELECT r.batch_file, r.dataset, r.player_id, r.scraped_at, r.loaded_at,
           (SELECT max(o.scraped_at) FROM rows o
            WHERE o.dataset = r.dataset AND o.player_id = r.player_id AND o.loaded_at < r.loaded_at) AS newer_scraped_at
    FROM rows r
)
SELECT DISTINCT batch_file, dataset, player_id, scraped_at, loaded_at, newer_scraped_at
FROM newer WHERE newer_scraped_at > scraped_at
