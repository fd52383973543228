WITH occ AS (
  SELECT listing_id, CAST(count_if(NOT coalesce(available = 't', false)) AS DOUBLE) / count(*) * 100 AS occupancy_rate, count(*) AS rows FROM calendar WHERE listing_id IS NOT NULL GROUP BY listing_id
)
SELECT listing_id, occupancy_rate FROM occ
