SELECT
    team_code,
    2024 AS season,
    'https://stats.example/teams/' || team_code || '/2024.html' AS url,
    team_code || '.html' AS file_name
FROM teams
