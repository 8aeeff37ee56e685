SELECT s.ticker, end_dt AS dt, count(*) AS models, avg(prediction::DOUBLE) AS mean_prediction,
       median(prediction::DOUBLE) AS median_prediction,
       count(*) FILTER (prediction > 0) AS up_votes, max(next_ret) AS ret
FROM scores s LEFT JOIN stocks b ON b.ticker = s.ticker AND b.dt = end_dt
WHERE prediction IS NOT NULL
GROUP BY s.ticker, end_dt
