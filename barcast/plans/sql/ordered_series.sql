SELECT experiment, ticker, row_index, dt, ret, prediction::FLOAT AS prediction, split
FROM run_rows ORDER BY experiment, ticker, row_index
