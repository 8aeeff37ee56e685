WITH RECURSIVE counted AS (
    SELECT ticker, dt, ret, count(ret) OVER (PARTITION BY ticker ORDER BY dt) AS seen FROM stocks
), variances AS (
    SELECT ticker, seen, ret * ret AS v FROM counted WHERE seen = 1 AND ret IS NOT NULL
    UNION ALL
    SELECT c.ticker, c.seen, 0.94 * v + 0.06 * ret * ret
    FROM variances p JOIN counted c ON c.ticker = p.ticker AND c.seen = p.seen + 1
    WHERE ret IS NOT NULL
)
SELECT ticker, dt, count(ret) OVER w AS n, avg(ret) OVER w AS mean_ret,
       stddev_samp(ret) OVER w AS volatility, sqrt(v) AS ewma_volatility
FROM counted LEFT JOIN variances USING (ticker, seen)
WINDOW w AS (PARTITION BY ticker ORDER BY dt ROWS 20 PRECEDING)
