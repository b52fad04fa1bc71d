-- Missing cells per column of the raw card table and in total.
WITH per_column AS (
    SELECT 'player_id' AS column_name, count(*) - count(player_id) AS null_cells FROM cards
    UNION ALL SELECT 'dataset' AS column_name, count(*) - count(dataset) AS null_cells FROM cards
    UNION ALL SELECT 'name' AS column_name, count(*) - count(name) AS null_cells FROM cards
    UNION ALL SELECT 'data_version' AS column_name, count(*) - count(data_version) AS null_cells FROM cards
    UNION ALL SELECT 'position' AS column_name, count(*) - count(position) AS null_cells FROM cards
    UNION ALL SELECT 'rating' AS column_name, count(*) - count(rating) AS null_cells FROM cards
    UNION ALL SELECT 'pc_prices' AS column_name, count(*) - count(pc_prices) AS null_cells FROM cards
    UNION ALL SELECT 'xbox_prices' AS column_name, count(*) - count(xbox_prices) AS null_cells FROM cards
    UNION ALL SELECT 'ps_prices' AS column_name, count(*) - count(ps_prices) AS null_cells FROM cards
    UNION ALL SELECT 'games' AS column_name, count(*) - count(games) AS null_cells FROM cards
    UNION ALL SELECT 'goals' AS column_name, count(*) - count(goals) AS null_cells FROM cards
    UNION ALL SELECT 'assists' AS column_name, count(*) - count(assists) AS null_cells FROM cards
    UNION ALL SELECT 'yellow' AS column_name, count(*) - count(yellow) AS null_cells FROM cards
    UNION ALL SELECT 'red' AS column_name, count(*) - count(red) AS null_cells FROM cards
    UNION ALL SELECT 'top_chem' AS column_name, count(*) - count(top_chem) AS null_cells FROM cards
    UNION ALL SELECT 'pace' AS column_name, count(*) - count(pace) AS null_cells FROM cards
    UNION ALL SELECT 'shooting' AS column_name, count(*) - count(shooting) AS null_cells FROM cards
    UNION ALL SELECT 'passing' AS column_name, count(*) - count(passing) AS null_cells FROM cards
    UNION ALL SELECT 'dribbling' AS column_name, count(*) - count(dribbling) AS null_cells FROM cards
    UNION ALL SELECT 'defending' AS column_name, count(*) - count(defending) AS null_cells FROM cards
    UNION ALL SELECT 'physicality' AS column_name, count(*) - count(physicality) AS null_cells FROM cards
    UNION ALL SELECT 'skill_moves' AS column_name, count(*) - count(skill_moves) AS null_cells FROM cards
    UNION ALL SELECT 'weak_foot' AS column_name, count(*) - count(weak_foot) AS null_cells FROM cards
    UNION ALL SELECT 'height_cm' AS column_name, count(*) - count(height_cm) AS null_cells FROM cards
    UNION ALL SELECT 'club_id' AS column_name, count(*) - count(club_id) AS null_cells FROM cards
    UNION ALL SELECT 'league_id' AS column_name, count(*) - count(league_id) AS null_cells FROM cards
    UNION ALL SELECT 'nation_id' AS column_name, count(*) - count(nation_id) AS null_cells FROM cards
    UNION ALL SELECT 'resource_ids' AS column_name, count(*) - count(resource_ids) AS null_cells FROM cards
    UNION ALL SELECT 'added_on' AS column_name, count(*) - count(added_on) AS null_cells FROM cards
    UNION ALL SELECT 'scrape_date' AS column_name, count(*) - count(scrape_date) AS null_cells FROM cards
    UNION ALL SELECT 'scraped_url' AS column_name, count(*) - count(scraped_url) AS null_cells FROM cards
)
SELECT column_name, CAST(null_cells AS BIGINT) AS null_cells, (SELECT count(*) FROM cards) AS rows FROM per_column
UNION ALL
SELECT 'all', CAST(sum(null_cells) AS BIGINT), (SELECT count(*) FROM cards) FROM per_column
