SELECT
    game_id,
    team,
    count(*) AS n_rows,
    sum(pts)::BIGINT AS player_pts,
    max(if(team = away, away_score, home_score)) AS final_score,
    player_pts - final_score AS gap
FROM player_games
GROUP BY game_id, team
HAVING gap <> 0
