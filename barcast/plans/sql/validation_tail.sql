SELECT ticker, dt,
       CASE WHEN place - 1 <= floor(m * 0.9) THEN 'train'
            WHEN place - 1 <= m THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, least(series_rows - 1, floor(series_rows * 0.67)) AS m FROM study_rows)
WHERE source = 'fund' AND place >= 2
