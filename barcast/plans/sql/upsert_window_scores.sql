SELECT experiment, ticker, end_dt, score_id, start_dt, prediction, versions FROM scores
