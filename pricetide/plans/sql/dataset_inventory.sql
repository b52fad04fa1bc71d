-- Raw rows, distinct rows, cards and repeated ids per dataset.
WITH d AS (SELECT DISTINCT * FROM cards),
ids AS (SELECT dataset, player_id, count(*) AS n FROM d GROUP BY dataset, player_id)
SELECT c.dataset, CAST(c.rows AS BIGINT) AS rows, CAST(x.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(x.cards AS BIGINT) AS cards, CAST(x.repeated_ids AS BIGINT) AS repeated_ids, 31 AS columns
FROM (SELECT dataset, count(*) AS rows FROM cards GROUP BY dataset) c
JOIN (SELECT dataset, sum(n) AS distinct_rows, count(*) AS cards, count(*) FILTER (WHERE n >= 2) AS repeated_ids
      FROM ids GROUP BY dataset) x USING (dataset)
