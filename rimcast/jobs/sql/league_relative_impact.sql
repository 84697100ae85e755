WITH RECURSIVE links AS (
    SELECT team AS one, opponent AS other FROM player_games
    UNION
    SELECT opponent, team FROM player_games
),
reachable (opponent, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT opponent, other FROM reachable JOIN links ON one = member
),
leagues AS (
    SELECT opponent, min(member) AS league FROM reachable GROUP BY opponent
)
SELECT
    pos_group,
    opponent,
    league,
    fantasy_mean,
    avg(fantasy_mean) OVER (PARTITION BY league, pos_group) AS league_mean,
    (fantasy_mean - league_mean) / nullif(league_mean, 0) AS impact
FROM ($team_impact)
JOIN leagues USING (opponent)
