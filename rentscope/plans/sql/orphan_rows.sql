SELECT 'calendar' AS table_name, (SELECT count(*) FROM calendar) AS total_rows,
       count(*) AS orphan_rows, count(DISTINCT listing_id) AS orphan_listing_ids
FROM calendar WHERE listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM reviews), count(*), count(DISTINCT listing_id)
FROM reviews WHERE listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
