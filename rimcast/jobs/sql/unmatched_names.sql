WITH names AS (
    SELECT player AS name, 'roster' AS found_in, count(*) AS n_rows FROM rosters GROUP BY player
    UNION ALL
    SELECT player_name, 'log', count(*) FROM player_games GROUP BY player_name
),
loosely AS (
    SELECT
        *,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS loose
    FROM names
)
SELECT
    name,
    found_in,
    n_rows,
    (SELECT min(name) FROM loosely WHERE found_in <> this.found_in AND loose = this.loose)
        AS suggestion
FROM loosely AS this
QUALIFY count(*) OVER (PARTITION BY name) = 1
