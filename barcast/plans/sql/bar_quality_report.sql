WITH checked AS (
    SELECT source, bar_id, ticker, dt, unnest([
        if(ticker IS NULL OR dt IS NULL, 'null_key', NULL),
        if(ticker IS NOT NULL AND dt IS NOT NULL AND bar_id < newest_id, 'superseded', NULL),
        if(close IS NULL, 'missing_close', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0,
           'nonpositive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR close > high OR open < low OR close < low, 'outside_range', NULL),
        if(volume IS NULL OR volume <= 0, 'no_volume', NULL)
    ]) AS rule
    FROM (SELECT *, max(bar_id) OVER (PARTITION BY source, ticker, dt) AS newest_id FROM loads)
)
SELECT source, bar_id, rule, ticker, dt FROM checked WHERE rule IS NOT NULL
