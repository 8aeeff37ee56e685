SELECT experiment, ticker, dt, variable,
       sum(term) OVER (PARTITION BY experiment, ticker, variable ORDER BY dt) AS value
FROM (SELECT *, unnest(['cum_actual', 'cum_predict']) AS variable, unnest([ret, prediction]) AS term
      FROM runs)
