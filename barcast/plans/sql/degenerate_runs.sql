WITH islands AS (
    SELECT experiment, ticker, sign(prediction) AS side,
           place - row_number() OVER (PARTITION BY experiment, ticker, sign(prediction) ORDER BY dt)
               AS island
    FROM runs WHERE prediction <> 0
), streaks AS (
    SELECT experiment, ticker, max(length) AS longest
    FROM (SELECT experiment, ticker, side, island, count(*) AS length FROM islands GROUP BY ALL)
    GROUP BY ALL
)
SELECT experiment, ticker, count(*) AS n_rows, count(prediction) AS scored,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       coalesce(max(longest), 0) AS longest_streak,
       CASE WHEN count(prediction) = 0 THEN 'empty'
            WHEN min(prediction) = max(prediction) THEN 'constant'
            WHEN min(prediction) >= 0 OR max(prediction) <= 0 THEN 'one_sided'
            ELSE 'ok' END AS verdict
FROM runs LEFT JOIN streaks USING (experiment, ticker)
GROUP BY experiment, ticker
