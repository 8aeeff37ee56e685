SELECT experiment, ticker, end_dt, alignment, dt, next_ret AS ret, prediction
FROM (SELECT *, unnest(['end', 'start']) AS alignment, unnest([end_dt, start_dt]) AS dt FROM scores)
JOIN stocks USING (ticker, dt)
