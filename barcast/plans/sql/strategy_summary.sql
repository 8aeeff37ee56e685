WITH daily AS (
    SELECT experiment, ticker, unnest(['follow', 'fade', 'sized', 'hold']) AS rule,
           unnest([coalesce(term, 0) FOR term IN
                   [stance * ret, -stance * ret, -stance * ret * 100 * abs(prediction), ret]]) AS p
    FROM runs
)
SELECT experiment, ticker, rule, count(*) AS days, sum(p) AS total, stddev_samp(p) AS volatility,
       if(min(p) < max(p), sqrt(252) * avg(p) / stddev_samp(p), NULL) AS sharpe,
       count(*) FILTER (p > 0) AS winning_days, count(*) FILTER (p < 0) AS losing_days
FROM daily GROUP BY ALL
