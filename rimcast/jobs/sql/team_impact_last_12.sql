WITH kept AS (
    SELECT *
    FROM player_games
    QUALIFY dense_rank() OVER (PARTITION BY opponent ORDER BY game_date DESC, game_id DESC) <= 12
)
SELECT * FROM (WITH player_games AS (SELECT * FROM kept) SELECT * FROM ($team_impact))
