-- The listing history that matching reads.
SELECT *, shop.city AS city FROM listing_history
