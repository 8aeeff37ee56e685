SELECT *, CASE WHEN quotes = 0 THEN 'empty' WHEN rejected > 0 THEN 'partial' ELSE 'loaded' END
          AS status
FROM (
    SELECT fetch_id, ticker, count(*) AS n_lines,
           count(*) FILTER (kind = 'quote') AS quotes,
           count(*) FILTER (kind = 'header') AS headers,
           count(*) FILTER (kind NOT IN ('quote', 'header')) AS rejected
    FROM lines GROUP BY ALL
)
