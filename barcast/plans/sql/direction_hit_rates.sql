SELECT experiment, coalesce(split, 'unknown') AS split,
       count(*) FILTER (prediction > 0 AND ret > 0) AS true_up,
       count(*) FILTER (prediction > 0 AND ret <= 0) AS false_up,
       count(*) FILTER (prediction <= 0 AND ret > 0) AS false_down,
       count(*) FILTER (prediction <= 0 AND ret <= 0) AS true_down,
       avg(((prediction > 0) = (ret > 0))::INTEGER) AS hit_rate,
       greatest(avg((ret > 0)::INTEGER), avg((ret <= 0)::INTEGER)) AS majority_rate
FROM scored GROUP BY ALL
