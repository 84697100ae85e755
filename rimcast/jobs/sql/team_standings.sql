WITH games AS (
    SELECT * FROM player_games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_id DESC) = 1 AND away <> home
),
sides AS (
    SELECT season, game_date, game_id, away AS team, away_score AS own, home_score AS other FROM games
    UNION ALL
    SELECT season, game_date, game_id, home, home_score, away_score FROM games
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY game_date DESC, game_id DESC) AS age
    FROM sides
)
SELECT
    season,
    team,
    count(*) AS n_games,
    count(*) FILTER (own > other) AS wins,
    count(*) FILTER (own < other) AS losses,
    wins / n_games AS win_rate,
    avg(own) AS points_for,
    avg(other) AS points_against,
    count(*) FILTER (own > other AND age <= 10) AS wins_last10
FROM aged
GROUP BY season, team
