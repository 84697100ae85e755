SELECT
    team,
    plain_name AS player,
    count(DISTINCT game_id) AS n_listed,
    count(DISTINCT game_id) FILTER (
        regexp_full_match(mp, '\s*[+-]?([0-9]+[.:]?[0-9]*|[.:][0-9]+)\s*')
    ) AS n_played,
    count(DISTINCT game_id) FILTER (mp = 'Did Not Play') AS n_did_not_play,
    count(DISTINCT game_id) FILTER (contains(mp, 'Did Not Dress')) AS n_did_not_dress,
    count(DISTINCT game_id) FILTER (contains(mp, 'Not With Team')) AS n_not_with_team,
    count(DISTINCT game_id) FILTER (contains(mp, 'Player Suspended')) AS n_suspended
FROM box_lines
JOIN ($name_spellings) ON raw_name = player_name
WHERE plain_name <> ''
GROUP BY team, plain_name
