-- Cards, mean price and mean forecast per action of the baseline report.
WITH reduced AS (
    SELECT * FROM (SELECT DISTINCT * FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, player_id ORDER BY scrape_date DESC NULLS LAST, pc_prices DESC NULLS LAST,
            name DESC NULLS LAST, data_version DESC NULLS LAST, position DESC NULLS LAST, rating DESC NULLS LAST, xbox_prices DESC NULLS LAST, ps_prices DESC NULLS LAST, games DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, yellow DESC NULLS LAST, red DESC NULLS LAST, top_chem DESC NULLS LAST, pace DESC NULLS LAST, shooting DESC NULLS LAST, passing DESC NULLS LAST, dribbling DESC NULLS LAST, defending DESC NULLS LAST, physicality DESC NULLS LAST, skill_moves DESC NULLS LAST, weak_foot DESC NULLS LAST, height_cm DESC NULLS LAST, club_id DESC NULLS LAST, league_id DESC NULLS LAST, nation_id DESC NULLS LAST, resource_ids DESC NULLS LAST, added_on DESC NULLS LAST, scraped_url DESC NULLS LAST) = 1
),
pieces AS (
    SELECT dataset, player_id, trim(pc_prices) AS t,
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
    SELECT dataset, player_id, pos, TRY_CAST(p AS DOUBLE) AS price
    FROM valid ANTI JOIN bad USING (dataset, player_id)
),
codes AS (
    SELECT dataset, column_name, category,
           CAST(row_number() OVER (PARTITION BY dataset, column_name ORDER BY category) - 1 AS DOUBLE) AS code
    FROM (SELECT DISTINCT dataset, 'data_version' AS column_name, coalesce(data_version, '0') AS category FROM reduced
          UNION SELECT DISTINCT dataset, 'position', coalesce(position, '0') FROM reduced)
),
kept AS (
    SELECT dataset, player_id, price, min(pos) AS pos FROM points WHERE price > 0 GROUP BY dataset, player_id, price
),
labelled AS (
    SELECT *, lead(price) OVER (PARTITION BY dataset, player_id ORDER BY pos) AS future_price FROM kept
),
features AS (
    SELECT l.dataset, l.player_id, l.pos, coalesce(r.name, '0') AS name,
           cv.code AS data_version, cp.code AS position,
           coalesce(CAST(r.rating AS DOUBLE), 0.0) AS rating, coalesce(CAST(r.pace AS DOUBLE), 0.0) AS pace, coalesce(CAST(r.shooting AS DOUBLE), 0.0) AS shooting, coalesce(CAST(r.passing AS DOUBLE), 0.0) AS passing, coalesce(CAST(r.dribbling AS DOUBLE), 0.0) AS dribbling, coalesce(CAST(r.defending AS DOUBLE), 0.0) AS defending, coalesce(CAST(r.physicality AS DOUBLE), 0.0) AS physicality, coalesce(CAST(r.skill_moves AS DOUBLE), 0.0) AS skill_moves, coalesce(CAST(r.weak_foot AS DOUBLE), 0.0) AS weak_foot, coalesce(CAST(r.height_cm AS DOUBLE), 0.0) AS height_cm,
           CASE WHEN trim(r.games) LIKE '[%]' AND len(regexp_extract_all(substr(trim(r.games), 2, length(trim(r.games)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(r.games), 2, length(trim(r.games)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(r.games), 2, length(trim(r.games)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS games,
           CASE WHEN trim(r.goals) LIKE '[%]' AND len(regexp_extract_all(substr(trim(r.goals), 2, length(trim(r.goals)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(r.goals), 2, length(trim(r.goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(r.goals), 2, length(trim(r.goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS goals,
           CASE WHEN trim(r.assists) LIKE '[%]' AND len(regexp_extract_all(substr(trim(r.assists), 2, length(trim(r.assists)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(r.assists), 2, length(trim(r.assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(r.assists), 2, length(trim(r.assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS assists,
           l.price, l.future_price, l.price - l.future_price AS price_change,
           coalesce(r.data_version, '0') AS data_version_text, coalesce(r.position, '0') AS position_text
    FROM labelled l
    JOIN reduced r USING (dataset, player_id)
    JOIN codes cv ON cv.dataset = l.dataset AND cv.column_name = 'data_version' AND cv.category = coalesce(r.data_version, '0')
    JOIN codes cp ON cp.dataset = l.dataset AND cp.column_name = 'position' AND cp.category = coalesce(r.position, '0')
),
summary AS (
    SELECT dataset, player_id, any_value(name) AS name, any_value(data_version_text) AS data_version,
           avg(rating) AS rating, any_value(position_text) AS position, avg(price) AS current_price,
           avg(price_change) AS avg_price_change
    FROM features GROUP BY dataset, player_id
),
decided AS (
    SELECT *, avg_price_change AS prediction, 0.05 * current_price AS tax,
           CASE WHEN current_price >= 150 AND current_price < 1000 THEN 50.0
                WHEN current_price >= 1000 AND current_price < 10000 THEN 100.0
                WHEN current_price >= 10000 AND current_price < 50000 THEN 250.0 END AS min_change
    FROM summary
),
report AS (
    SELECT dataset, player_id, name, data_version, rating, position, current_price, avg_price_change, prediction,
           tax, min_change,
           CASE WHEN abs(prediction) > tax AND abs(prediction) >= min_change AND prediction > 0 THEN 'Buy'
                WHEN abs(prediction) > tax AND abs(prediction) >= min_change AND prediction < 0 THEN 'Sell'
                ELSE 'Nothing' END AS action,
           CAST(row_number() OVER (PARTITION BY dataset ORDER BY avg_price_change DESC NULLS LAST,
                prediction DESC NULLS LAST, current_price DESC NULLS LAST, player_id) AS INTEGER) AS rank
    FROM decided
)
SELECT dataset, action, count(*) AS cards, avg(current_price) AS mean_current_price, avg(prediction) AS mean_prediction
FROM report GROUP BY dataset, action
