SELECT fund, m.ticker, count(*) AS days,
       if(min(f.ret) < max(f.ret), regr_slope(s.ret, f.ret), NULL) AS beta,
       if(min(f.ret) < max(f.ret), regr_intercept(s.ret, f.ret), NULL) AS alpha,
       nullif(corr(s.ret, f.ret), 'NaN') AS correlation
FROM members m JOIN stocks s USING (ticker) JOIN funds f ON f.ticker = fund AND f.dt = s.dt
WHERE s.ret IS NOT NULL AND f.ret IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
