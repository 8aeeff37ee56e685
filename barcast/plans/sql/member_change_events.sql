WITH listings AS (
    SELECT DISTINCT * FROM symbols
    WHERE fund IS NOT NULL AND ticker IS NOT NULL AND listed_on IS NOT NULL
), steps AS (
    SELECT *, lag(listed_on) OVER (PARTITION BY fund ORDER BY listed_on) AS previous_listed_on
    FROM (SELECT DISTINCT fund, listed_on FROM listings)
    QUALIFY previous_listed_on IS NOT NULL
), later AS (
    SELECT s.*, ticker FROM steps s JOIN listings l ON l.fund = s.fund AND l.listed_on = s.listed_on
), earlier AS (
    SELECT s.*, ticker
    FROM steps s JOIN listings l ON l.fund = s.fund AND l.listed_on = s.previous_listed_on
)
SELECT fund, listed_on, ticker, 'joined' AS change, previous_listed_on
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT fund, listed_on, ticker, 'left' AS change, previous_listed_on
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
