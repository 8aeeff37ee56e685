SELECT source, nullif(ticker, '') AS ticker, dt, open, high, low, close, volume, adj_close
FROM loads
