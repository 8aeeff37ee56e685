WITH cases AS (
    SELECT a.experiment, signal_lag, unnest([0, 10, 50]) AS threshold_bp, a.ret,
           b.prediction AS signal
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS signal_lag FROM runs) a
    LEFT JOIN runs b ON b.experiment = a.experiment AND b.ticker = a.ticker
                    AND b.place = a.place - signal_lag
)
SELECT experiment, signal_lag, threshold_bp, count(profit) AS trades,
       count(*) FILTER (profit > 0) AS winners, coalesce(sum(profit), 0) AS total_profit
FROM (SELECT *, if(abs(signal) * 10000 > threshold_bp, sign(signal) * ret, NULL) AS profit
      FROM cases)
GROUP BY ALL
