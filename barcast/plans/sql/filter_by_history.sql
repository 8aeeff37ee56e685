SELECT ticker, dt, ret
FROM funds
QUALIFY min(dt) OVER (PARTITION BY ticker) <= DATE '2003-01-01' AND dt > DATE '2003-01-01'
