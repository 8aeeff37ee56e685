SELECT ticker, dt, ret
FROM study_rows WHERE source = 'component' AND ticker IN (SELECT ticker FROM symbols)
