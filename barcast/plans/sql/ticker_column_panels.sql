WITH kept AS (
    SELECT * FROM study_rows WHERE source = 'fund'
), tickers AS (
    SELECT ticker, (row_number() OVER (ORDER BY ticker) - 1)::INTEGER AS column_no
    FROM (SELECT DISTINCT ticker FROM kept)
), cells AS (
    SELECT * FROM (SELECT DISTINCT dt FROM kept), tickers
)
SELECT unnest(['inputs', 'labels']) AS panel, dt, ticker, column_no, unnest([ret, next_ret]) AS ret
FROM cells LEFT JOIN kept USING (dt, ticker)
