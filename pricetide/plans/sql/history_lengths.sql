-- Entries of each reduced card's history per platform; null when malformed.
WITH reduced AS (
    SELECT * FROM (SELECT DISTINCT * FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, player_id ORDER BY scrape_date DESC NULLS LAST, pc_prices DESC NULLS LAST,
            name DESC NULLS LAST, data_version DESC NULLS LAST, position DESC NULLS LAST, rating DESC NULLS LAST, xbox_prices DESC NULLS LAST, ps_prices DESC NULLS LAST, games DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, yellow DESC NULLS LAST, red DESC NULLS LAST, top_chem DESC NULLS LAST, pace DESC NULLS LAST, shooting DESC NULLS LAST, passing DESC NULLS LAST, dribbling DESC NULLS LAST, defending DESC NULLS LAST, physicality DESC NULLS LAST, skill_moves DESC NULLS LAST, weak_foot DESC NULLS LAST, height_cm DESC NULLS LAST, club_id DESC NULLS LAST, league_id DESC NULLS LAST, nation_id DESC NULLS LAST, resource_ids DESC NULLS LAST, added_on DESC NULLS LAST, scraped_url DESC NULLS LAST) = 1
),
cells AS (
    SELECT dataset, player_id, 'pc' AS platform, trim(pc_prices) AS t FROM reduced
    UNION ALL SELECT dataset, player_id, 'xbox', trim(xbox_prices) FROM reduced
    UNION ALL SELECT dataset, player_id, 'ps', trim(ps_prices) FROM reduced
),
pieces AS (
    SELECT dataset, player_id, platform,
           CASE WHEN t LIKE '[%' AND t LIKE '%]' AND length(t) >= 2
                THEN string_split(substr(t, 2, length(t) - 2), ',') END AS pieces
    FROM cells
),
entries AS (
    SELECT dataset, player_id, platform, pieces, unnest(range(0, len(pieces) // 3)) AS k
    FROM pieces WHERE len(pieces) >= 3 AND len(pieces) % 3 = 0
),
bad AS (
    SELECT DISTINCT dataset, player_id, platform FROM entries
    WHERE NOT ((trim(pieces[3 * k + 1] || ',' || pieces[3 * k + 2]) LIKE '''%''' AND length(trim(pieces[3 * k + 1] || ',' || pieces[3 * k + 2])) >= 2)
               AND regexp_full_match(trim(pieces[3 * k + 3]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(trim(pieces[3 * k + 3]) AS DOUBLE)))
)
SELECT p.dataset, p.player_id, p.platform,
       CAST(CASE WHEN p.pieces IS NULL THEN NULL
                 WHEN len(p.pieces) < 2 THEN 0
                 WHEN len(p.pieces) % 3 <> 0 THEN NULL
                 WHEN b.dataset IS NOT NULL THEN NULL
                 ELSE len(p.pieces) // 3 END AS INTEGER) AS entries
FROM pieces p LEFT JOIN bad b USING (dataset, player_id, platform)
