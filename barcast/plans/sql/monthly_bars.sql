WITH months AS (
    SELECT ticker, date_trunc('month', dt)::DATE AS month_start, count(*) AS days,
           first(open ORDER BY dt) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY dt) FILTER (close IS NOT NULL) AS close,
           sum(volume) AS volume,
           last(adj_close ORDER BY dt) FILTER (adj_close IS NOT NULL) AS adj_close
    FROM stocks GROUP BY 1, 2
)
SELECT * EXCLUDE (earlier), if(earlier > 0, (close - earlier) / earlier, NULL) AS ret
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY month_start) AS earlier FROM months)
