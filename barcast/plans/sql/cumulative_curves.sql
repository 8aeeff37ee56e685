SELECT experiment, ticker, dt, sum(ret) OVER w AS cum_actual, sum(prediction) OVER w AS cum_predict
FROM runs
WINDOW w AS (PARTITION BY experiment, ticker ORDER BY dt)
