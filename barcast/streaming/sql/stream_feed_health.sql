SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (line_no = 1) AS files, count(*) AS n_lines,
       count(*) FILTER (len(fields) <> 7) AS malformed, max(length(line))::INTEGER AS longest_line
FROM lines GROUP BY ALL
