SELECT
    player_name,
    count(*) AS n_games,
    stddev_samp(fantasy) / nullif(abs(avg(fantasy)), 0) AS fantasy_dev,
    (stddev_samp(pts) + stddev_samp(trb) + stddev_samp(ast))
        / nullif(abs(avg(pts::BIGINT + trb + ast)), 0) AS stats_dev
FROM player_games
GROUP BY player_name
HAVING n_games >= 3
