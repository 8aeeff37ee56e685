SELECT ticker, dt, open, high, low, close, volume, adj_close
FROM stocks WHERE ticker IN (SELECT ticker FROM symbols)
