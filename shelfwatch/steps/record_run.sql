SELECT 'listings' AS stage, 'start' AS status, NULL::BIGINT AS row_count, '' AS detail
UNION ALL
SELECT 'listings', 'finish', count(*), count(*)::VARCHAR FROM listing_history
