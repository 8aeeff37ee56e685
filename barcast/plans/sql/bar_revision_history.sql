WITH starts AS (
    SELECT *
    FROM (SELECT *, [open, high, low, close, volume, adj_close] AS numbers FROM loads)
    WHERE source = 'component' AND ticker IS NOT NULL AND dt IS NOT NULL
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY ticker, dt ORDER BY bar_id)
)
SELECT ticker, dt, (row_number() OVER w)::INTEGER AS version,
       open, high, low, close, volume, adj_close,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY ticker, dt ORDER BY bar_id)
