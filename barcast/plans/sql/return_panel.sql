WITH days AS (
    SELECT DISTINCT fund, dt FROM features JOIN stocks USING (ticker) WHERE dt > DATE '2003-01-01'
)
SELECT fund, dt, list(ticker ORDER BY ticker) AS tickers, list(ret ORDER BY ticker) AS rets
FROM days JOIN features USING (fund) LEFT JOIN stocks USING (ticker, dt)
GROUP BY fund, dt
