WITH placed AS (
    SELECT experiment, dt, prediction, ret,
           row_number() OVER (PARTITION BY experiment, dt ORDER BY prediction) AS by_prediction,
           row_number() OVER (PARTITION BY experiment, dt ORDER BY ret) AS by_ret
    FROM scored
), ranked AS (
    SELECT experiment, dt,
           avg(by_prediction) OVER (PARTITION BY experiment, dt, prediction) AS x,
           avg(by_ret) OVER (PARTITION BY experiment, dt, ret) AS y
    FROM placed
)
SELECT experiment, dt, count(*) AS tickers, round(nullif(corr(x, y), 'NaN'), 9) AS rank_correlation
FROM ranked GROUP BY ALL HAVING count(*) >= 3
