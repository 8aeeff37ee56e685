WITH starts AS (
    SELECT *
    FROM (SELECT *, [open, high, low, close, volume, adj_close] AS numbers FROM loads)
    WHERE source = 'component' AND ticker IS NOT NULL AND dt IS NOT NULL
      AND epoch_us(loaded_at) <= epoch_us(TIMESTAMP '2017-03-01')
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY ticker, dt ORDER BY bar_id)
)
SELECT ticker, dt, version, open, high, low, close, volume, adj_close
FROM (SELECT *, (row_number() OVER (PARTITION BY ticker, dt ORDER BY bar_id))::INTEGER AS version
      FROM starts)
QUALIFY version = max(version) OVER (PARTITION BY ticker, dt)
