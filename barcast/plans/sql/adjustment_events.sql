WITH adjusted AS (
    SELECT *, if(earlier > 0, (adj_close - earlier) / earlier, NULL) AS adj_ret
    FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY dt) AS earlier FROM stocks)
)
SELECT ticker, dt, ret, adj_ret, adj_ret - ret AS gap
FROM adjusted WHERE abs(adj_ret - ret) > 0.001
