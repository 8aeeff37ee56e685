WITH periods AS (
    SELECT *, CASE WHEN split IN ('train', 'validation') THEN 'training'
                   WHEN split = 'test' THEN 'test' ELSE 'unknown' END AS period
    FROM run_rows
), trades AS (
    SELECT *, coalesce(sign(lag(prediction) OVER w), 0) AS stance
    FROM periods
    WINDOW w AS (PARTITION BY experiment, ticker, period ORDER BY dt)
)
SELECT experiment, ticker, period, dt, variable,
       sum(term) OVER (PARTITION BY experiment, ticker, period, variable ORDER BY dt) AS value
FROM (
    SELECT *,
           unnest(['cum_actual', 'cum_predict', 'cum_follow', 'cum_fade', 'cum_sized']) AS variable,
           unnest([ret, prediction, if(stance = 0, 0, stance * ret), if(stance = 0, 0, -stance * ret),
                   if(stance = 0, 0, -stance * ret * 100 * abs(prediction))]) AS term
    FROM trades
)
