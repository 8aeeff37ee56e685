SELECT ticker, dt, min(dt) OVER w AS start_dt, series_rows,
       list([ret::FLOAT]) OVER w AS x, next_ret::FLOAT AS label
FROM study_rows
WHERE source = 'component'
WINDOW w AS (PARTITION BY ticker ORDER BY dt ROWS 4 PRECEDING)
QUALIFY place >= 5
