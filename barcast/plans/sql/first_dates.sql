SELECT ticker, min(dt) AS min_dt, max(dt) AS max_dt, count(DISTINCT dt) AS bar_days
FROM component_bars WHERE ticker IS NOT NULL GROUP BY ticker
