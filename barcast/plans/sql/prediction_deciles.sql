WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY prediction, ticker, dt) - 1 AS i,
           count(*) OVER (PARTITION BY experiment) AS n
    FROM scored
)
SELECT experiment, (10 * i // n + 1)::INTEGER AS decile, count(*) AS pairs,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(ret) AS mean_ret
FROM placed GROUP BY ALL
