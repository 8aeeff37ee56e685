SELECT experiment, ticker, dt, variable,
       sum(term) OVER (PARTITION BY experiment, ticker, variable ORDER BY dt) AS value
FROM (
    SELECT *,
           unnest(['cum_actual', 'cum_predict', 'cum_profit', 'cum_sized_profit']) AS variable,
           unnest([ret, prediction, if(stance = 0, 0, -stance * ret),
                   if(stance = 0, 0, -stance * ret * 100 * abs(prediction))]) AS term
    FROM runs
)
