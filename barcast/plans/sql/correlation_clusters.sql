WITH RECURSIVE links AS (
    SELECT here, there
    FROM (SELECT DISTINCT a.ticker AS here, b.ticker AS there
          FROM members a JOIN members b ON a.fund = b.fund AND a.ticker <> b.ticker)
    JOIN stocks a ON a.ticker = here
    JOIN stocks b ON b.ticker = there AND b.dt = a.dt
    GROUP BY ALL HAVING count(a.ret + b.ret) >= 30 AND nullif(corr(a.ret, b.ret), 'NaN') >= 0.6
), reached AS (
    SELECT DISTINCT ticker, ticker AS other FROM stocks
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size FROM reached GROUP BY ticker
