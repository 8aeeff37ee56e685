SELECT ticker, dt, close,
       if(earlier > 0, (close - earlier) / earlier, NULL) AS ret,
       if(later > 0 AND close <> 0, (later - close) / close, NULL) AS next_ret
FROM (
    SELECT *, lag(close) OVER w AS earlier, lead(close) OVER w AS later
    FROM winning_quotes
    WHERE ticker IN (SELECT ticker FROM symbols)
    WINDOW w AS (PARTITION BY ticker ORDER BY dt)
)
