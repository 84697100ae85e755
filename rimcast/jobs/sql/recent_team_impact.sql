WITH kept AS (
    SELECT *
    FROM player_games
    QUALIFY row_number() OVER (PARTITION BY game_date ORDER BY player_name DESC, row_id DESC) <= 45
)
SELECT * FROM (WITH player_games AS (SELECT * FROM kept) SELECT * FROM ($team_impact))
