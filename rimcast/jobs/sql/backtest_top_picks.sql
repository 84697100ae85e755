WITH options AS (
    SELECT
        game_date,
        player_name,
        fantasy,
        lag(round((mean_all + mean_last10 + 2 * mean_last5) / 4, 6)) OVER career AS expected
    FROM ($rolling_form)
    JOIN player_games USING (row_id, player_name, game_date)
    WINDOW career AS (PARTITION BY player_name ORDER BY game_no)
    QUALIFY lag(game_date) OVER career < game_date
),
picked AS (
    SELECT * FROM options
    QUALIFY row_number() OVER (PARTITION BY game_date ORDER BY expected DESC, player_name) <= 10
)
SELECT
    game_date,
    count(picked.fantasy) AS n_picks,
    count(picked.fantasy + best.place) AS n_hits,
    avg(picked.fantasy) AS picked_mean,
    avg(best.fantasy) AS best_mean
FROM picked
FULL JOIN ($stream_daily_leaders) AS best USING (game_date, player_name)
GROUP BY game_date
