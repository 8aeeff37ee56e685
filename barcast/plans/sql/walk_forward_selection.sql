WITH years AS (
    SELECT experiment, ticker, year(dt)::INTEGER AS year, count(error) AS pairs,
           avg(error ORDER BY dt) AS mse, sum(coalesce(stance * ret, 0)) AS profit
    FROM runs GROUP BY ALL
)
SELECT y.ticker, y.year, count(*) OVER (PARTITION BY y.ticker, y.year) AS candidates,
       y.experiment, p.mse AS prior_mse, y.profit
FROM years y
JOIN years p ON p.experiment = y.experiment AND p.ticker = y.ticker AND p.year = y.year - 1
WHERE p.pairs >= 20
QUALIFY row_number() OVER (PARTITION BY y.ticker, y.year ORDER BY p.mse, y.experiment) = 1
