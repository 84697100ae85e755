WITH verdicts AS (
    SELECT
        row_id,
        game_id,
        player_name,
        mp IS NULL AS no_minutes,
        pts <> 2 * fg::BIGINT + fg3 + ft AS points,
        trb <> orb::BIGINT + drb AS rebounds,
        fg > fga OR fg3 > fg3a OR ft > fta AS attempts,
        row_id > min(row_id) OVER (PARTITION BY game_id, team, player_name) AS repeat
    FROM player_games
)
SELECT row_id, rule, game_id, player_name
FROM verdicts UNPIVOT (broken FOR rule IN (no_minutes, points, rebounds, attempts, repeat))
WHERE broken
