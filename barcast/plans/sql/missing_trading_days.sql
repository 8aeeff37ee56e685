WITH steps AS (
    SELECT ticker, dt, lead(dt) OVER (PARTITION BY ticker ORDER BY dt) AS next_dt FROM stocks
)
SELECT ticker, min(c.dt) AS gap_start, max(c.dt) AS gap_end, count(*) AS missing_days
FROM steps s JOIN (SELECT DISTINCT dt FROM stocks) c ON c.dt > s.dt AND c.dt < s.next_dt
GROUP BY ticker, s.dt
