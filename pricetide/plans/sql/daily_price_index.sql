-- Cards priced, exact median and mean price per dataset, platform and day.
WITH pp AS (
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
    FROM pieces
    WHERE len(pieces) >= 3 AND len(pieces) % 3 = 0
),
checked AS (
    SELECT dataset, player_id, platform, CAST(k AS INTEGER) AS pos,
           trim(pieces[3 * k + 1] || ',' || pieces[3 * k + 2]) AS d,
           trim(pieces[3 * k + 3]) AS p
    FROM entries
),
valid AS (
    SELECT *,
           (d LIKE '''%''' AND length(d) >= 2)
           AND regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(TRY_CAST(p AS DOUBLE)) AS ok
    FROM checked
),
good AS (
    SELECT dataset, player_id, platform FROM valid GROUP BY ALL HAVING bool_and(ok)
)
SELECT v.dataset, v.player_id, v.platform, v.pos, substr(v.d, 2, length(v.d) - 2) AS date,
       TRY_CAST(v.p AS DOUBLE) AS price
FROM valid v SEMI JOIN good g USING (dataset, player_id, platform)
)
SELECT dataset, platform, date, count(*) AS priced_cards, quantile_cont(price, 0.5) AS median_price,
       avg(price) AS mean_price
FROM pp WHERE price > 0 GROUP BY dataset, platform, date
