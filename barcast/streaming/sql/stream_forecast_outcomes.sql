SELECT experiment, date_trunc('month', end_dt)::DATE AS month_start,
       count(prediction + next_ret) AS settled,
       count(*) - count(prediction + next_ret) AS unsettled,
       avg(pow(prediction::DOUBLE - next_ret, 2)) AS mse,
       count(*) FILTER (sign(prediction) * sign(next_ret) > 0) AS hits
FROM scores s LEFT JOIN stocks b ON b.ticker = s.ticker AND b.dt = end_dt
GROUP BY ALL
