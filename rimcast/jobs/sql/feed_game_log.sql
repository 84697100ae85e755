WITH cells AS (
    SELECT box_lines.* REPLACE (plain_name AS player_name, replace(mp, ':', '.') AS mp)
    FROM box_lines
    JOIN ($name_spellings) ON raw_name = player_name
),
typed AS (
    SELECT
        player_name,
        team,
        game_id,
        try_cast(
            regexp_extract(COLUMNS('^mp|_pct'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z')
                AS DOUBLE
        ),
        coalesce(
            try_cast(
                regexp_extract(
                    COLUMNS('^(fg3?a?|fta?|[odt]rb|ast|stl|blk|tov|pf|pts|plus_minus)\z'),
                    '^\s*[+-]?[0-9]+\s*\z'
                ) AS INTEGER
            ),
            0
        )
    FROM cells
)
SELECT DISTINCT
    player_name, mp, fg, fga, fg_pct, fg3, fg3a, fg3_pct, ft, fta, ft_pct,
    orb, drb, trb, ast, stl, blk, tov, pf, pts, plus_minus,
    team, game_id, away, home, away_score, home_score, game_date,
    if(team = away, home, away) AS opponent,
    season,
    pts + trb + ast + stl + blk + fg + fg3 + ft AS fantasy_plus,
    tov + (fga - fg) + (fg3a - fg3) + (fta - ft) AS fantasy_minus,
    fantasy_plus - fantasy_minus AS fantasy
FROM typed
JOIN ($feed_game_results) USING (game_id)
WHERE player_name <> '' AND mp IS NOT NULL
