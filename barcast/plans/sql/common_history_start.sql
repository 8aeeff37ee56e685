WITH spans AS (
    SELECT fund, ticker, min(dt) AS first_dt, max(dt) AS last_dt
    FROM members LEFT JOIN stocks USING (ticker) GROUP BY ALL
), per_fund AS (
    SELECT fund, count(*) AS members, count(first_dt) AS priced_members,
           max(first_dt) AS common_start,
           first(ticker ORDER BY first_dt DESC, ticker) FILTER (first_dt IS NOT NULL)
               AS latest_starter,
           min(last_dt) AS common_end
    FROM spans GROUP BY fund
), attendance AS (
    SELECT fund, dt, count(*) AS present FROM members JOIN stocks USING (ticker) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM attendance WHERE fund = f.fund AND present = f.priced_members)
          AS complete_days
FROM per_fund f
