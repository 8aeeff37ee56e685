WITH differences AS (
    SELECT a.ticker, a.experiment AS experiment_a, b.experiment AS experiment_b,
           a.error - b.error AS d
    FROM scored a
    JOIN scored b ON a.ticker = b.ticker AND a.dt = b.dt AND a.experiment < b.experiment
    WHERE a.split = 'test' AND b.split = 'test'
)
SELECT ticker, experiment_a, experiment_b, count(*) AS days, avg(d) AS mean_diff,
       if(min(d) < max(d), avg(d) / (stddev_samp(d) / sqrt(count(*))), NULL) AS t_stat
FROM differences GROUP BY ALL HAVING count(*) >= 2
