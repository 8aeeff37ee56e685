WITH days AS (
    SELECT experiment, dt, greatest(1, count(*) // 5) AS side_size,
           list(next_ret ORDER BY prediction, s.ticker) AS rets
    FROM scores s JOIN stocks b ON b.ticker = s.ticker AND b.dt = end_dt
    WHERE prediction IS NOT NULL AND next_ret IS NOT NULL
    GROUP BY experiment, dt HAVING count(*) >= 2
)
SELECT *, sum(long_ret - short_ret) OVER (PARTITION BY experiment ORDER BY dt) AS cum_profit
FROM (
    SELECT experiment, dt, side_size,
           list_avg(rets[-side_size:]) AS long_ret, list_avg(rets[1:side_size]) AS short_ret
    FROM days
)
