-- PC price points of the cards named 'Ostavio Brenhardt'.
WITH reduced AS (
    SELECT * FROM (SELECT DISTINCT * FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, player_id ORDER BY scrape_date DESC NULLS LAST, pc_prices DESC NULLS LAST,
            name DESC NULLS LAST, data_version DESC NULLS LAST, position DESC NULLS LAST, rating DESC NULLS LAST, xbox_prices DESC NULLS LAST, ps_prices DESC NULLS LAST, games DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, yellow DESC NULLS LAST, red DESC NULLS LAST, top_chem DESC NULLS LAST, pace DESC NULLS LAST, shooting DESC NULLS LAST, passing DESC NULLS LAST, dribbling DESC NULLS LAST, defending DESC NULLS LAST, physicality DESC NULLS LAST, skill_moves DESC NULLS LAST, weak_foot DESC NULLS LAST, height_cm DESC NULLS LAST, club_id DESC NULLS LAST, league_id DESC NULLS LAST, nation_id DESC NULLS LAST, resource_ids DESC NULLS LAST, added_on DESC NULLS LAST, scraped_url DESC NULLS LAST) = 1
),
pieces AS (
    SELECT dataset, player_id,
           CASE WHEN trim(pc_prices) LIKE '[%' AND trim(pc_prices) LIKE '%]' AND length(trim(pc_prices)) >= 2
                THEN string_split(substr(trim(pc_prices), 2, length(trim(pc_prices)) - 2), ',') END AS pieces
    FROM reduced
),
wellformed AS (
    SELECT dataset, player_id, pieces FROM pieces
    WHERE pieces IS NOT NULL AND (len(pieces) < 2 OR len(pieces) % 3 = 0)
),
entries AS (
    SELECT dataset, player_id, pieces, unnest(range(0, len(pieces) // 3)) AS k
    FROM wellformed WHERE len(pieces) >= 3
),
checked AS (
    SELECT dataset, player_id, CAST(k AS INTEGER) AS pos,
           trim(pieces[3 * k + 1] || ',' || pieces[3 * k + 2]) AS d, trim(pieces[3 * k + 3]) AS p
    FROM entries
),
valid AS (
    SELECT *, (d LIKE '''%''' AND length(d) >= 2)
              AND regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(p AS DOUBLE)) AS ok
    FROM checked
),
bad AS (SELECT DISTINCT dataset, player_id FROM valid WHERE NOT ok),
good_cards AS (SELECT dataset, player_id FROM wellformed ANTI JOIN bad USING (dataset, player_id)),
points AS (
    SELECT dataset, player_id, pos, substr(d, 2, length(d) - 2) AS date, TRY_CAST(p AS DOUBLE) AS price
    FROM valid ANTI JOIN bad USING (dataset, player_id)
)
SELECT p.dataset, p.player_id, p.pos, r.name, r.data_version, r.rating, p.date, p.price
FROM points p JOIN reduced r USING (dataset, player_id) WHERE r.name = 'Ostavio Brenhardt'
