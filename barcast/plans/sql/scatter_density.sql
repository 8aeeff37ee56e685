SELECT experiment,
       greatest(-50, least(50, floor(ret * 200)))::INTEGER AS ret_bin,
       greatest(-50, least(50, floor(prediction * 1000)))::INTEGER AS prediction_bin,
       count(*) AS pairs
FROM scored GROUP BY ALL
