WITH lookbacks AS (
    SELECT experiment, min(lookback) AS lookback FROM experiments
    GROUP BY experiment HAVING count(DISTINCT lookback) = 1 AND min(lookback) >= 1
), trades AS (
    SELECT a.experiment, a.ticker, a.dt, b.prediction AS signal,
           coalesce(sign(b.prediction) * a.ret, 0) AS profit,
           coalesce(a.stance * a.ret, 0) AS reported
    FROM runs a JOIN lookbacks USING (experiment)
    LEFT JOIN runs b ON b.experiment = a.experiment AND b.ticker = a.ticker
                    AND b.place = a.place - (lookback - 1)
)
SELECT experiment, ticker, dt, signal, profit,
       sum(profit) OVER w AS cum_profit, sum(reported) OVER w AS cum_reported
FROM trades
WINDOW w AS (PARTITION BY experiment, ticker ORDER BY dt)
