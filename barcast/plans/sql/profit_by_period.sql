SELECT experiment, period, count(*) AS n_rows, count(DISTINCT ticker) AS tickers,
       coalesce(sum(ret), 0) AS actual, coalesce(sum(stance * ret), 0) AS follow_profit,
       coalesce(sum(-stance * ret * 100 * abs(prediction)), 0) AS sized_profit
FROM (SELECT *, unnest([strftime(dt, '%Y-%m'), strftime(dt, '%Y'), 'all']) AS period FROM runs)
GROUP BY ALL
