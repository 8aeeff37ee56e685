WITH early_bars AS (
    SELECT ticker, dt, close FROM loads
    WHERE source = 'component' AND ticker IS NOT NULL AND dt IS NOT NULL
      AND epoch_us(loaded_at) < epoch_us(TIMESTAMP '2017-03-01')
    QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY bar_id DESC) = 1
), early AS (
    SELECT *, lag(close) OVER w AS earlier, lead(close) OVER w AS later
    FROM early_bars WINDOW w AS (PARTITION BY ticker ORDER BY dt)
)
SELECT s.ticker, s.dt, ret, next_ret,
       CASE WHEN e.dt IS NULL THEN 'new'
            WHEN ret IS DISTINCT FROM if(earlier > 0, (e.close - earlier) / earlier, NULL)
              OR next_ret IS DISTINCT FROM
                 if(later > 0 AND e.close <> 0, (later - e.close) / e.close, NULL) THEN 'changed'
            ELSE 'same' END AS change
FROM stocks s LEFT JOIN early e ON e.ticker = s.ticker AND e.dt = s.dt
