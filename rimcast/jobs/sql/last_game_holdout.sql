SELECT
    row_id, player_name, game_date, opponent, fantasy,
    CASE
        WHEN lead(row_id) OVER (PARTITION BY player_name ORDER BY game_date, row_id) IS NOT NULL
            THEN 'history'
        WHEN game_date = max(game_date) OVER () THEN 'test'
        ELSE 'stale'
    END AS role
FROM player_games
WHERE mp IS NOT NULL
