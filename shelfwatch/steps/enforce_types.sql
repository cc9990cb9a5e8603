SELECT listing_id, scraped_at,
    try_cast(regexp_extract(count_review, '^ *\d{1,15} *$') AS BIGINT) AS count_review,
    try_cast(regexp_extract(rating_average, '^[-+.eE\d ]+$') AS DOUBLE) AS rating_average
FROM listing_history
