SELECT q.ticker, q.dt, q.open, q.high, q.low, q.close, q.volume, q.adj_close,
       CASE WHEN b.bar_id IS NULL THEN 'inserted'
            WHEN [q.open, q.high, q.low, q.close, q.volume, q.adj_close] IS NOT DISTINCT FROM
                 [b.open, b.high, b.low, b.close, b.volume, b.adj_close] THEN 'unchanged'
            ELSE 'updated' END AS action
FROM winning_quotes q LEFT JOIN stocks b ON b.ticker = q.ticker AND b.dt = q.dt
UNION ALL
SELECT ticker, dt, open, high, low, close, volume, adj_close, 'kept'
FROM stocks ANTI JOIN winning_quotes USING (ticker, dt)
