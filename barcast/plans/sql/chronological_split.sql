WITH windows AS (
    SELECT ticker, lookback, dt, place - lookback AS row_index,
           least(series_rows - lookback + 1, floor(series_rows * 0.67)) AS m
    FROM (SELECT *, unnest([1, 2, 5]) AS lookback FROM study_rows WHERE source = 'component')
    WHERE place >= lookback
)
SELECT ticker, lookback, dt, row_index,
       CASE WHEN row_index < floor(m * 0.9) THEN 'train'
            WHEN row_index < m THEN 'validation' ELSE 'test' END AS split
FROM windows
