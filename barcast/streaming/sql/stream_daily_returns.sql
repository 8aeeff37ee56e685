SELECT ticker, dt, ret, next_ret FROM stocks
