WITH per_run AS (
    SELECT experiment, ticker, count(*) AS pairs, avg(error ORDER BY dt) AS mean_error
    FROM scored WHERE split = 'test' GROUP BY ALL
), totals AS (
    SELECT experiment, count(*) AS tickers, sum(pairs)::BIGINT AS pairs,
           sum(pairs * mean_error) / sum(pairs) AS mse, count(*) FILTER (mean_error = best) AS wins
    FROM (SELECT *, min(mean_error) OVER (PARTITION BY ticker) AS best FROM per_run)
    GROUP BY experiment
)
SELECT *, (rank() OVER (ORDER BY mse))::INTEGER AS place FROM totals
