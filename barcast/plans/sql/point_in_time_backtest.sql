WITH versions AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_us(loaded_at) / 86400e6)::INTEGER AS loaded_on
    FROM loads WHERE source = 'component'
), visible AS (
    SELECT s.ticker, s.dt, v.dt = s.dt AS own, v.close
    FROM stocks s JOIN versions v ON v.ticker = s.ticker AND v.dt <= s.dt AND v.loaded_on <= s.dt
    QUALIFY row_number() OVER (
        PARTITION BY s.ticker, s.dt, v.dt = s.dt ORDER BY v.dt DESC, v.bar_id DESC) = 1
), known AS (
    SELECT ticker, dt, max(if(own, close, NULL)) AS today, max(if(own, NULL, close)) AS previous
    FROM visible GROUP BY ticker, dt
), signals AS (
    SELECT ticker, dt, next_ret AS ret,
           CASE WHEN previous > 0 THEN (today - previous) / previous END AS known_signal,
           stocks.ret AS restated_signal
    FROM stocks LEFT JOIN known USING (ticker, dt)
), profits AS (
    SELECT *, coalesce(sign(lag(known_signal) OVER w) * ret, 0) AS known_profit,
           coalesce(sign(lag(restated_signal) OVER w) * ret, 0) AS restated_profit
    FROM signals WINDOW w AS (PARTITION BY ticker ORDER BY dt)
)
SELECT ticker, dt, ret, known_signal, restated_signal,
       sum(known_profit) OVER w AS cum_known, sum(restated_profit) OVER w AS cum_restated
FROM profits WINDOW w AS (PARTITION BY ticker ORDER BY dt)
