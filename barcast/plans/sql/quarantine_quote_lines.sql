SELECT fetch_id, line_no, ticker, line, kind AS reason
FROM lines WHERE kind NOT IN ('quote', 'header')
