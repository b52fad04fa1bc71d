-- Cards, updated cards, update rows, unmatched and null-id update rows per dataset.
WITH reduced AS (SELECT DISTINCT dataset, player_id FROM cards),
per_key AS (
    SELECT dataset, player_id, count(*) AS n FROM price_updates GROUP BY dataset, player_id
),
datasets AS (SELECT dataset FROM reduced UNION SELECT dataset FROM price_updates)
SELECT d.dataset,
       CAST((SELECT count(*) FROM reduced r WHERE r.dataset = d.dataset) AS BIGINT) AS cards,
       CAST((SELECT count(*) FROM reduced r SEMI JOIN per_key k USING (dataset, player_id)
             WHERE r.dataset = d.dataset) AS BIGINT) AS updated_cards,
       CAST((SELECT count(*) FROM price_updates u WHERE u.dataset = d.dataset) AS BIGINT) AS update_rows,
       CAST((SELECT count(*) FROM price_updates u WHERE u.dataset = d.dataset AND u.player_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM reduced r WHERE r.dataset = u.dataset AND r.player_id = u.player_id))
            AS BIGINT) AS unknown_rows,
       CAST((SELECT count(*) FROM price_updates u WHERE u.dataset = d.dataset AND u.player_id IS NULL) AS BIGINT)
           AS null_id_rows
FROM datasets d
