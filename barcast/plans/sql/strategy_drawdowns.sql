WITH curves AS (
    SELECT experiment, ticker, dt,
           round(sum(coalesce(stance * ret, 0))
                 OVER (PARTITION BY experiment, ticker ORDER BY dt), 9) AS curve
    FROM runs
), troughs AS (
    SELECT *, peak - curve AS depth
    FROM (SELECT *, max(curve) OVER (PARTITION BY experiment, ticker ORDER BY dt) AS peak
          FROM curves)
    QUALIFY row_number() OVER (PARTITION BY experiment, ticker ORDER BY peak - curve DESC, dt) = 1
)
SELECT experiment, ticker, depth AS max_drawdown,
       min(c.dt) FILTER (depth > 0 AND c.curve = peak) AS peak_dt,
       min(t.dt) FILTER (depth > 0) AS trough_dt,
       min(c.dt) FILTER (depth > 0 AND c.dt > t.dt AND c.curve >= peak) AS recovery_dt
FROM troughs t JOIN curves c USING (experiment, ticker)
GROUP BY experiment, ticker, depth
