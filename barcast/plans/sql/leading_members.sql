WITH related AS (
    SELECT fund, m.ticker, count(*) AS days, nullif(corr(s.ret, f.next_ret), 'NaN') AS correlation
    FROM members m JOIN stocks s USING (ticker) JOIN funds f ON f.ticker = fund AND f.dt = s.dt
    WHERE s.ret IS NOT NULL AND f.next_ret IS NOT NULL
    GROUP BY ALL
)
SELECT fund,
       (row_number() OVER (PARTITION BY fund ORDER BY abs(correlation) DESC, ticker))::INTEGER
           AS place,
       ticker, days, correlation
FROM related WHERE days >= 30 AND correlation IS NOT NULL
QUALIFY place <= 5
