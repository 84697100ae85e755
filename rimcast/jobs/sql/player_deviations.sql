SELECT
    roster_id,
    player,
    stddev_samp(fantasy) / nullif(abs(avg(fantasy)), 0) AS fantasy_dev,
    (stddev_samp(pts) + stddev_samp(trb) + stddev_samp(ast))
        / nullif(abs(avg(pts::BIGINT + trb + ast)), 0) AS stats_dev
FROM rosters
JOIN player_games ON player_name = player
GROUP BY roster_id, player
HAVING count(*) >= 3
