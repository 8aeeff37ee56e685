WITH totals AS (
    SELECT experiment, ticker, sum(coalesce(stance * ret, 0)) AS gross,
           coalesce(sum(abs(stance - before)), 0)::BIGINT AS turnover
    FROM (SELECT *, lag(stance) OVER (PARTITION BY experiment, ticker ORDER BY dt) AS before
          FROM runs)
    GROUP BY ALL
)
SELECT *, gross - 0.0005 * turnover AS net, gross / nullif(turnover, 0) AS break_even_cost
FROM totals
