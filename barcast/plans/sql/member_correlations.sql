WITH couples AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_funds
    FROM members a JOIN members b ON a.fund = b.fund AND a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, shared_funds, count(*) AS days,
       nullif(corr(a.ret, b.ret), 'NaN') AS correlation
FROM couples
JOIN stocks a ON a.ticker = ticker_a
JOIN stocks b ON b.ticker = ticker_b AND b.dt = a.dt
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30
