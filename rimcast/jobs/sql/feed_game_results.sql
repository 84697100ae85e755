WITH sides AS (
    SELECT DISTINCT game_id, row_idx, team, total FROM line_scores
),
undisputed AS (
    SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY game_id, row_idx) = 1
)
SELECT
    game_id,
    a.team AS away,
    h.team AS home,
    a.total AS away_score,
    h.total AS home_score,
    try_strptime(regexp_extract(game_id, '^[0-9]{8}'), '%Y%m%d')::DATE AS game_date,
    if(game_date > DATE '2023-09-01', 2024, 2023) AS season
FROM undisputed AS a
JOIN undisputed AS h USING (game_id)
WHERE a.row_idx = 0
    AND h.row_idx = 1
    AND (a.team || h.team || a.total || h.total || game_date) IS NOT NULL
