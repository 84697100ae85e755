SELECT
    player_name,
    row_number() OVER (PARTITION BY player_name ORDER BY game_date DESC, row_id DESC)::INTEGER
        AS recency,
    row_id, game_id, game_date, opponent, mp, pts, trb, ast, fantasy
FROM player_games
QUALIFY recency <= 10
