SELECT experiment, ticker, coalesce(split, 'unknown') AS split,
       count(*) AS n_rows, count(error) AS pairs, avg(error) AS mse,
       avg((ret = round_even(prediction, 0))::INTEGER) AS rounded_accuracy
FROM runs GROUP BY ALL
