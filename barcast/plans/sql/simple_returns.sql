SELECT dt, ticker, ret FROM stocks
