SELECT experiment, ticker, dt,
       row_number() OVER (PARTITION BY experiment ORDER BY ticker, row_index, dt) - 1 AS seq,
       row_index, ret, prediction::FLOAT AS prediction
FROM run_rows
