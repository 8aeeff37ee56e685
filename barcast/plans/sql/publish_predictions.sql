SELECT experiment, s.ticker, dt,
       row_number() OVER (PARTITION BY experiment, s.ticker ORDER BY dt) - 1 AS row_index,
       next_ret AS ret, prediction
FROM scores s JOIN stocks b ON b.ticker = s.ticker AND b.dt = s.end_dt
