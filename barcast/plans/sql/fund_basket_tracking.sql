WITH listings AS (
    SELECT DISTINCT * FROM symbols
    WHERE fund IS NOT NULL AND ticker IS NOT NULL AND listed_on IS NOT NULL
), days AS (
    SELECT ticker AS fund, dt, ret AS fund_ret,
           (SELECT max(listed_on) FROM listings WHERE fund = f.ticker AND listed_on <= f.dt)
               AS issue
    FROM funds f
)
SELECT d.fund, d.dt, count(l.ticker) AS listed, count(s.ret) AS priced, fund_ret,
       avg(s.ret) AS basket_ret, fund_ret - avg(s.ret) AS gap
FROM days d
LEFT JOIN listings l ON l.fund = d.fund AND l.listed_on = issue
LEFT JOIN stocks s ON s.ticker = l.ticker AND s.dt = d.dt
GROUP BY d.fund, d.dt, fund_ret
