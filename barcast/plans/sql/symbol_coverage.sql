WITH known AS (
    SELECT ticker FROM symbols
    UNION SELECT ticker FROM quote_lines
    UNION SELECT ticker FROM component_bars
), counted AS (
    SELECT ticker,
           (SELECT count(DISTINCT fund) FROM symbols WHERE ticker = k.ticker) AS funds,
           (SELECT count(DISTINCT fetch_id) FROM quote_lines WHERE ticker = k.ticker) AS downloads,
           (SELECT count(DISTINCT dt) FROM component_bars WHERE ticker = k.ticker) AS bar_days,
           (SELECT max(dt) FROM component_bars WHERE ticker = k.ticker) AS last_dt
    FROM known k WHERE ticker IS NOT NULL
)
SELECT *,
       CASE WHEN NOT EXISTS (SELECT 1 FROM symbols WHERE ticker = c.ticker) THEN 'unlisted'
            WHEN bar_days = 0 AND downloads = 0 THEN 'missing'
            WHEN bar_days = 0 THEN 'not_loaded'
            WHEN last_dt < (SELECT max(last_dt) FROM counted) THEN 'stale'
            ELSE 'current' END AS status
FROM counted c
