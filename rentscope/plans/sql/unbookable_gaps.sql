-- Open nights per listing, numbered, so that consecutive nights share date minus number.
WITH days AS (
  SELECT listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS night,
         available, minimum_nights, replace(replace(price, '$', ''), ',', '') AS digits
  FROM calendar
), nights AS (
  SELECT listing_id, night, coalesce(min(minimum_nights), 1) AS minimum,
         min(CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(digits AS DOUBLE) END) AS price
  FROM days WHERE night IS NOT NULL AND available = 't' GROUP BY ALL
), runs AS (
  SELECT *, night - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY night) AS INTEGER) AS run FROM nights
), ends AS (
  SELECT *, max(night) OVER (PARTITION BY listing_id, run) AS run_end FROM runs
), last_days AS (
  SELECT listing_id, max(night) AS last_night FROM days GROUP BY ALL
)
SELECT listing_id, min(night) AS gap_start, run_end AS gap_end, count(*) AS nights, min(minimum) AS shortest_minimum,
       coalesce(sum(price), 0) AS open_value
FROM ends JOIN last_days USING (listing_id)
GROUP BY listing_id, run, run_end, last_night
HAVING run_end < last_night AND NOT bool_or(minimum <= run_end - night + 1)
