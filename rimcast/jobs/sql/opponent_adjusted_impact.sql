WITH RECURSIVE outings AS (
    SELECT player_name, opponent, fantasy FROM player_games WHERE mp >= 25
),
effects (pass, opponent, effect) AS (
    SELECT DISTINCT 0, opponent, 0::DOUBLE FROM outings
    UNION ALL
    SELECT pass + 1, opponent, avg(fantasy - level)
    FROM (
        SELECT *, avg(fantasy - effect) OVER (PARTITION BY player_name) AS level
        FROM outings
        JOIN effects USING (opponent)
        WHERE pass < 10
    )
    GROUP BY pass, opponent
)
SELECT opponent, count(*) AS n_rows, avg(fantasy) AS fantasy_mean, effect
FROM outings
JOIN effects USING (opponent)
WHERE pass = 10
GROUP BY opponent, effect
