WITH means AS (
    SELECT
        CASE
            WHEN pos ILIKE '%g%' THEN 'G'
            WHEN pos ILIKE '%f%' THEN 'F'
            WHEN pos ILIKE '%c%' THEN 'C'
        END AS pos_group,
        opponent,
        avg(fantasy) AS fantasy_mean,
        avg(pts) AS pts_mean,
        avg(trb) AS trb_mean,
        avg(ast) AS ast_mean
    FROM player_games
    JOIN rosters ON player = player_name
    WHERE mp >= 25 AND pos_group IS NOT NULL
    GROUP BY pos_group, opponent
)
SELECT
    *,
    (fantasy_mean - avg(fantasy_mean) OVER peers) / nullif(fantasy_mean, 0) AS fantasy_impact,
    (pts_mean - avg(pts_mean) OVER peers) / nullif(pts_mean, 0) AS pts_impact,
    (trb_mean - avg(trb_mean) OVER peers) / nullif(trb_mean, 0) AS trb_impact,
    (ast_mean - avg(ast_mean) OVER peers) / nullif(ast_mean, 0) AS ast_impact
FROM means
WINDOW peers AS (PARTITION BY pos_group)
