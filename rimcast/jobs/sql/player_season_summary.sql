SELECT
    player_name,
    season,
    count(*) AS n_games,
    last(team ORDER BY game_date, row_id) AS last_team,
    avg(trunc(mp) + (mp - trunc(mp)) * 100 / 60) AS minutes_mean,
    avg(pts) AS pts_mean,
    avg(trb) AS trb_mean,
    avg(ast) AS ast_mean,
    avg(fantasy) AS fantasy_mean,
    sum(fg) / nullif(sum(fga), 0) AS fg_rate,
    if(n_games >= 3, stddev_samp(fantasy) / nullif(abs(fantasy_mean), 0), NULL) AS fantasy_dev
FROM player_games
GROUP BY player_name, season
