SELECT
    row_id,
    player_name,
    game_date,
    row_number() OVER career AS game_no,
    avg(fantasy) OVER (career ROWS UNBOUNDED PRECEDING) AS mean_all,
    avg(fantasy) OVER (career ROWS 9 PRECEDING) AS mean_last10,
    avg(fantasy) OVER (career ROWS 4 PRECEDING) AS mean_last5,
    CASE
        WHEN game_no >= 3
            THEN stddev_samp(fantasy) OVER (career ROWS 9 PRECEDING) / nullif(abs(mean_last10), 0)
    END AS dev_last10
FROM player_games
WINDOW career AS (PARTITION BY player_name ORDER BY game_date, row_id)
