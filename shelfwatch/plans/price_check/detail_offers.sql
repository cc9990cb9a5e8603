-- uses: offers_with_fallback
SELECT * EXCLUDE (price_text) FROM offers_with_fallback
