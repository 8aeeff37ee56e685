SELECT ticker, ticker || ',' || line AS buffer_line
FROM lines
WHERE len(fields) = 7 AND kind <> 'header' AND ticker IN (SELECT ticker FROM symbols)
