WITH earlier AS (
    SELECT
        season,
        fantasy,
        avg(fantasy) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS "all",
        avg(fantasy) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS last10,
        avg(fantasy) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS last5,
        ("all" + last10 + 2 * last5) / 4 AS dashboard_blend,
        "all" + last10 * 2 / 3 AS backtest_blend
    FROM player_games
    WINDOW career AS (PARTITION BY player_name ORDER BY game_date, row_id)
)
SELECT
    predictor,
    season,
    count(*) AS n_games,
    avg(abs(prediction - fantasy)) AS mae,
    avg(prediction - fantasy) AS bias
FROM earlier
UNPIVOT (prediction FOR predictor IN ("all", last10, last5, dashboard_blend, backtest_blend))
GROUP BY predictor, season
