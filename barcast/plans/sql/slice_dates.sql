SELECT dt, ticker, ret FROM study_rows WHERE source = 'fund'
