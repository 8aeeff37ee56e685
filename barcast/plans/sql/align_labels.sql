SELECT ticker, dt, [[lag(ret::FLOAT) OVER w], [ret::FLOAT]] AS x, next_ret AS label
FROM study_rows
WHERE source = 'fund'
WINDOW w AS (PARTITION BY ticker ORDER BY dt)
QUALIFY place >= 2
