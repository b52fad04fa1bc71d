-- Cards with two or more raw rows in a dataset, and the scrape date of the row kept.
WITH per_card AS (
    SELECT dataset, player_id, count(*) AS rows FROM cards GROUP BY dataset, player_id HAVING count(*) >= 2
),
distinct_rows AS (
    SELECT dataset, player_id, count(*) AS n FROM (SELECT DISTINCT * FROM cards) GROUP BY dataset, player_id
),
kept AS (
    SELECT dataset, player_id, scrape_date FROM (SELECT DISTINCT * FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, player_id ORDER BY scrape_date DESC NULLS LAST, pc_prices DESC NULLS LAST,
            name DESC NULLS LAST, data_version DESC NULLS LAST, position DESC NULLS LAST, rating DESC NULLS LAST, xbox_prices DESC NULLS LAST, ps_prices DESC NULLS LAST, games DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, yellow DESC NULLS LAST, red DESC NULLS LAST, top_chem DESC NULLS LAST, pace DESC NULLS LAST, shooting DESC NULLS LAST, passing DESC NULLS LAST, dribbling DESC NULLS LAST, defending DESC NULLS LAST, physicality DESC NULLS LAST, skill_moves DESC NULLS LAST, weak_foot DESC NULLS LAST, height_cm DESC NULLS LAST, club_id DESC NULLS LAST, league_id DESC NULLS LAST, nation_id DESC NULLS LAST, resource_ids DESC NULLS LAST, added_on DESC NULLS LAST, scraped_url DESC NULLS LAST) = 1
)
SELECT p.dataset, p.player_id, CAST(p.rows AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       k.scrape_date AS kept_scrape_date
FROM per_card p JOIN distinct_rows d USING (dataset, player_id) JOIN kept k USING (dataset, player_id)
