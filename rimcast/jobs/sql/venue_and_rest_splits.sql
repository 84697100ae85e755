WITH games AS (
    SELECT
        *,
        team = home AS at_home,
        EXISTS (
            SELECT 1
            FROM player_games
            WHERE player_name = this.player_name AND game_date = this.game_date - 1
        ) AS back_to_back
    FROM player_games AS this
)
SELECT
    player_name,
    at_home,
    back_to_back,
    count(*) AS n_games,
    avg(fantasy) AS fantasy_mean,
    avg(pts) AS pts_mean,
    avg(trb) AS trb_mean,
    avg(ast) AS ast_mean
FROM games
GROUP BY player_name, at_home, back_to_back
