WITH lines AS (
    SELECT * FROM player_games
    WHERE mp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, team, game_id, player_name ORDER BY row_id) = 1
),
spans AS (
    SELECT season, team, player_name AS teammate, min(game_date) AS first_date,
        max(game_date) AS last_date, list(game_id) AS games
    FROM lines
    GROUP BY ALL
),
paired AS (
    SELECT season, team, player_name AS player, teammate, fantasy,
        list_contains(games, game_id) AS together
    FROM lines JOIN spans USING (season, team)
    WHERE player_name <> teammate AND game_date BETWEEN first_date AND last_date
)
SELECT
    season,
    team,
    player,
    teammate,
    count(*) FILTER (together) AS n_with,
    count(*) FILTER (NOT together) AS n_without,
    avg(fantasy) FILTER (together) AS fantasy_with,
    avg(fantasy) FILTER (NOT together) AS fantasy_without,
    fantasy_without - fantasy_with AS gain
FROM paired
GROUP BY season, team, player, teammate
HAVING n_with > 0 AND n_without > 0
