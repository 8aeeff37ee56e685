WITH calendar AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS day FROM (SELECT DISTINCT dt FROM stocks)
), grid AS (
    SELECT ticker, dt, day
    FROM (SELECT ticker, min(dt) AS first_dt, max(dt) AS last_dt FROM stocks GROUP BY ticker)
    JOIN calendar ON dt BETWEEN first_dt AND last_dt
), priced AS (
    SELECT ticker, dt, day, close FROM stocks JOIN calendar USING (dt) WHERE close > 0
)
SELECT g.ticker, g.dt, p.close, p.dt AS source_dt, g.day - p.day AS stale_days
FROM grid g ASOF LEFT JOIN priced p ON p.ticker = g.ticker AND g.dt >= p.dt
