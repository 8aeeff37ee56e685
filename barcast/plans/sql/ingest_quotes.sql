SELECT ticker, dt, open, high, low, close, volume, adj_close FROM quotes
