SELECT experiment, ticker, count(*) AS n_rows, max(dt) AS last_dt,
       coalesce(sign(last(prediction ORDER BY dt)), 0)::INTEGER AS next_stance,
       coalesce(sum(ret), 0) AS cum_actual, coalesce(sum(stance * ret), 0) AS follow_profit,
       coalesce(sum(-stance * ret * 100 * abs(prediction)), 0) AS sized_profit
FROM runs GROUP BY experiment, ticker
