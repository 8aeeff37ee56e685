SELECT source || '_returns' AS table_name, ticker, dt, ret FROM bar_returns
UNION ALL
SELECT 'fund_next_day_returns', ticker, dt, next_ret FROM funds
