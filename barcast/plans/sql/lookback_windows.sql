SELECT ticker, dt, lag(dt) OVER w AS start_dt, 2 AS lookback, series_rows, place - 2 AS row_index,
       [[lag(ret::FLOAT) OVER w], [ret::FLOAT]] AS x
FROM study_rows
WHERE source = 'fund'
WINDOW w AS (PARTITION BY ticker ORDER BY dt)
QUALIFY place >= 2
