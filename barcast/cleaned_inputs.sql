WITH loads AS (
    SELECT source, bar_id, ticker, dt, loaded_at,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM (SELECT 'component' AS source, * FROM component_bars
          UNION ALL BY NAME
          SELECT 'fund' AS source, * FROM fund_bars)
), bars AS (
    SELECT * FROM loads
    WHERE ticker IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, ticker, dt ORDER BY bar_id DESC) = 1
), bar_returns AS (
    SELECT *,
           CASE WHEN lag(close) OVER w > 0
                THEN (close - lag(close) OVER w) / lag(close) OVER w END AS ret,
           CASE WHEN lead(close) OVER w > 0 AND close <> 0
                THEN (lead(close) OVER w - close) / close END AS next_ret
    FROM bars
    WINDOW w AS (PARTITION BY source, ticker ORDER BY dt)
), stocks AS (
    SELECT * FROM bar_returns WHERE source = 'component'
), funds AS (
    SELECT * FROM bar_returns WHERE source = 'fund'
), study_rows AS (
    SELECT *,
           row_number() OVER (PARTITION BY source, ticker ORDER BY dt) AS place,
           count(*) OVER (PARTITION BY source, ticker) AS series_rows
    FROM bar_returns
    WHERE dt > DATE '1998-12-22' AND dt < DATE '2017-02-28'
), members AS (
    SELECT DISTINCT fund, ticker FROM symbols WHERE fund IS NOT NULL AND ticker IS NOT NULL
), features AS (
    SELECT * FROM members WHERE ticker IN (SELECT ticker FROM stocks WHERE dt <= DATE '2003-01-01')
), lines AS (
    SELECT *,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(fields) <> 7 THEN 'field_count'
                WHEN fields[1] = 'Date' THEN 'header'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR fields[1] LIKE '0000%'
                     OR try_strptime(fields[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
                WHEN NOT list_bool_and([regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?')
                                        FOR field IN fields[2:]]) THEN 'bad_number'
                ELSE 'quote' END AS kind
    FROM (SELECT DISTINCT *, string_split(line, ',') AS fields FROM quote_lines)
), quotes AS (
    SELECT fetched_at, fetch_id, line_no, ticker,
           try_cast(fields[1] AS DATE) AS dt,
           try_cast(fields[2] AS DOUBLE) AS open,
           try_cast(fields[3] AS DOUBLE) AS high,
           try_cast(fields[4] AS DOUBLE) AS low,
           try_cast(fields[5] AS DOUBLE) AS close,
           try_cast(fields[6] AS DOUBLE) AS volume,
           try_cast(fields[7] AS DOUBLE) AS adj_close
    FROM lines WHERE kind = 'quote'
), winning_quotes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY ticker, dt ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC) = 1
), scores AS (
    SELECT experiment, ticker, end_dt, score_id, start_dt,
           CASE WHEN isfinite(prediction) THEN prediction END AS prediction,
           count(*) OVER (PARTITION BY experiment, ticker, end_dt) AS versions
    FROM window_scores
    QUALIFY row_number() OVER (PARTITION BY experiment, ticker, end_dt ORDER BY score_id DESC) = 1
), run_rows AS (
    SELECT experiment, ticker, dt, row_index, split,
           CASE WHEN isfinite(ret) THEN ret END AS ret,
           CASE WHEN isfinite(prediction) THEN prediction::DOUBLE END AS prediction
    FROM (SELECT DISTINCT * FROM stored_predictions)
), runs AS (
    SELECT *,
           row_number() OVER w AS place,
           coalesce(sign(lag(prediction) OVER w), 0)::INTEGER AS stance,
           (prediction - ret) * (prediction - ret) AS error
    FROM run_rows
    WINDOW w AS (PARTITION BY experiment, ticker ORDER BY dt)
), scored AS (
    SELECT * FROM runs WHERE error IS NOT NULL
)
