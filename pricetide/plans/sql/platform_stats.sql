-- Games, goals and assists of each reduced card for PS, Xbox and PC.
WITH reduced AS (
    SELECT * FROM (SELECT DISTINCT * FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, player_id ORDER BY scrape_date DESC NULLS LAST, pc_prices DESC NULLS LAST,
            name DESC NULLS LAST, data_version DESC NULLS LAST, position DESC NULLS LAST, rating DESC NULLS LAST, xbox_prices DESC NULLS LAST, ps_prices DESC NULLS LAST, games DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, yellow DESC NULLS LAST, red DESC NULLS LAST, top_chem DESC NULLS LAST, pace DESC NULLS LAST, shooting DESC NULLS LAST, passing DESC NULLS LAST, dribbling DESC NULLS LAST, defending DESC NULLS LAST, physicality DESC NULLS LAST, skill_moves DESC NULLS LAST, weak_foot DESC NULLS LAST, height_cm DESC NULLS LAST, club_id DESC NULLS LAST, league_id DESC NULLS LAST, nation_id DESC NULLS LAST, resource_ids DESC NULLS LAST, added_on DESC NULLS LAST, scraped_url DESC NULLS LAST) = 1
)
SELECT dataset, player_id,
       CASE WHEN trim(games) LIKE '[%]' AND len(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS games_ps,
       CASE WHEN trim(games) LIKE '[%]' AND len(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS games_xbox,
       CASE WHEN trim(games) LIKE '[%]' AND len(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(games), 2, length(trim(games)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS games_pc,
       CASE WHEN trim(goals) LIKE '[%]' AND len(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS goals_ps,
       CASE WHEN trim(goals) LIKE '[%]' AND len(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS goals_xbox,
       CASE WHEN trim(goals) LIKE '[%]' AND len(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(goals), 2, length(trim(goals)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS goals_pc,
       CASE WHEN trim(assists) LIKE '[%]' AND len(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[1], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS assists_ps,
       CASE WHEN trim(assists) LIKE '[%]' AND len(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[2], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS assists_xbox,
       CASE WHEN trim(assists) LIKE '[%]' AND len(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')) = 3 AND regexp_full_match(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(replace(replace(regexp_extract_all(substr(trim(assists), 2, length(trim(assists)) - 2), '\s*''[^'']*''\s*|[^,]+')[3], '''', ''), ',', '')) AS DOUBLE) ELSE 0.0 END AS assists_pc
FROM reduced
