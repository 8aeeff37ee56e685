SELECT ticker, dt, [[ret::FLOAT]] AS x FROM study_rows WHERE source = 'fund'
