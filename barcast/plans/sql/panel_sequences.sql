WITH steps AS (
    SELECT fund, f.dt, f.next_ret, list(s.ret::FLOAT ORDER BY m.ticker) AS step
    FROM features m
    JOIN funds f ON f.ticker = m.fund AND f.dt > DATE '2003-01-01'
    LEFT JOIN stocks s ON s.ticker = m.ticker AND s.dt = f.dt
    GROUP BY ALL
)
SELECT fund, dt, lag(dt) OVER w AS start_dt, [lag(step) OVER w, step] AS x, next_ret::FLOAT AS label
FROM steps
WINDOW w AS (PARTITION BY fund ORDER BY dt)
QUALIFY start_dt IS NOT NULL
