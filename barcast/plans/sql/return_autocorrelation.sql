WITH placed AS (
    SELECT ticker, ret, row_number() OVER (PARTITION BY ticker ORDER BY dt) AS place FROM stocks
)
SELECT a.ticker, lag_rows, count(a.ret + b.ret) AS pairs,
       if(count(a.ret + b.ret) >= 3, nullif(corr(a.ret, b.ret), 'NaN'), NULL) AS correlation
FROM (SELECT *, unnest(range(1, 11))::INTEGER AS lag_rows FROM placed) a
LEFT JOIN placed b ON b.ticker = a.ticker AND b.place = a.place - lag_rows
GROUP BY ALL
