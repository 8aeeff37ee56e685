SELECT ticker, dt, ret, next_ret AS label FROM funds
