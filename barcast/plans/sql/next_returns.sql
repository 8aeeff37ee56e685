SELECT dt, ticker, next_ret AS ret FROM stocks
