SELECT experiment, ticker, dt,
       row_number() OVER (PARTITION BY experiment, ticker ORDER BY dt) - 1 AS row_index,
       ret, prediction::FLOAT AS prediction
FROM run_rows WHERE split IS DISTINCT FROM 'test'
