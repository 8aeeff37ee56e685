WITH kept AS (
    SELECT ticker, dt, next_ret AS outcome, ret AS prediction,
           coalesce(sign(lag(ret) OVER (PARTITION BY ticker ORDER BY dt)), 0) AS stance
    FROM study_rows
    WHERE source = 'component' AND ret IS NOT NULL AND next_ret IS NOT NULL
)
SELECT ticker, dt, outcome AS ret, prediction,
       sum(outcome) OVER w AS cum_actual,
       sum(prediction) OVER w AS cum_predict,
       sum(stance * outcome) OVER w AS cum_profit
FROM kept
WINDOW w AS (PARTITION BY ticker ORDER BY dt)
