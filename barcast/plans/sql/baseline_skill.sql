WITH baselines AS (
    SELECT *, lag(ret) OVER (PARTITION BY experiment, ticker ORDER BY dt) AS previous,
           avg(ret) FILTER (split = 'train') OVER (PARTITION BY experiment, ticker) AS mean
    FROM runs
)
SELECT experiment, ticker, count(*) AS pairs, avg(error) AS model_mse, avg(ret * ret) AS zero_mse,
       avg(pow(previous - ret, 2)) AS previous_mse, avg(pow(mean - ret, 2)) AS mean_mse,
       1 - avg(error) / nullif(avg(ret * ret), 0) AS skill
FROM baselines WHERE split = 'test' AND error IS NOT NULL AND previous IS NOT NULL
GROUP BY ALL
