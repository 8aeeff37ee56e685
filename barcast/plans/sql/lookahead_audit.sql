WITH related AS (
    SELECT a.experiment, a.ticker, shift, count(a.prediction + b.ret) AS pairs,
           if(count(a.prediction + b.ret) >= 30, nullif(corr(a.prediction, b.ret), 'NaN'), NULL)
               AS correlation
    FROM (SELECT *, unnest(range(-1, 10))::INTEGER AS shift FROM runs) a
    LEFT JOIN runs b
           ON b.experiment = a.experiment AND b.ticker = a.ticker AND b.place = a.place + shift
    GROUP BY ALL
)
SELECT *, coalesce(shift >= 0 AND abs(correlation) > 0.5, false) AS suspicious FROM related
