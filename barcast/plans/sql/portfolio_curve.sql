SELECT *, sum(profit) OVER w AS cum_profit, sum(hold_ret) OVER w AS cum_hold
FROM (
    SELECT experiment, dt, count(*) AS tickers, avg(stance * ret) AS profit, avg(ret) AS hold_ret
    FROM runs WHERE ret IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY experiment ORDER BY dt)
