WITH batch AS ($feed_game_log)
SELECT * FROM player_games WHERE game_id NOT IN (SELECT game_id FROM batch)
UNION ALL
SELECT
    (SELECT coalesce(max(row_id), 0) FROM player_games) + row_number() OVER (
        ORDER BY game_id, team, player_name, mp, fg, fga, fg_pct NULLS FIRST, fg3, fg3a,
            fg3_pct NULLS FIRST, ft, fta, ft_pct NULLS FIRST, orb, drb, trb, ast, stl, blk, tov, pf,
            pts, plus_minus
    ),
    *
FROM batch
