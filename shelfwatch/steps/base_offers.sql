-- uses: page_offers
SELECT run_at, url, offer_kind, name, price, stock, price_text
FROM page_offers
WHERE offer_kind = 'base'
