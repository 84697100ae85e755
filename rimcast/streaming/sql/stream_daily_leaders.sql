SELECT
    game_date,
    row_number() OVER (PARTITION BY game_date ORDER BY max(fantasy) DESC, player_name)::INTEGER
        AS place,
    player_name,
    max(fantasy) AS fantasy
FROM player_games
GROUP BY game_date, player_name
QUALIFY place <= 10
