SELECT experiment, ticker, dt, sum(ret) OVER w AS cum_actual, sum(prediction) OVER w AS cum_predict,
       sum(if(stance = 0, 0, -stance * ret * 100 * abs(prediction))) OVER w AS cum_profit
FROM runs
WINDOW w AS (PARTITION BY experiment, ticker ORDER BY dt)
