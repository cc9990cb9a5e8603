-- uses: category_assortment_load
WITH shares AS (
    SELECT scraped_at, category_id, brand, count(*) AS listings, sum(most)::BIGINT AS reviews,
        sum(most) / nullif(sum(sum(most)) OVER (PARTITION BY scraped_at, category_id), 0)
            AS review_share
    FROM (
        SELECT scraped_at, category_id, lower(brand) AS brand, listing_id, max(count_review) AS most
        FROM category_assortment_load
        WHERE brand IS NOT NULL AND listing_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY scraped_at, category_id, brand
)
SELECT *, sum(review_share * review_share) OVER leaf AS concentration,
    (rank() OVER (leaf ORDER BY reviews DESC))::INTEGER AS brand_rank
FROM shares
WINDOW leaf AS (PARTITION BY scraped_at, category_id)
