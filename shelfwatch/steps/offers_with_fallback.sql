-- uses: page_offers
SELECT run_at, url,
    CAST(row_number() OVER (PARTITION BY run_at, url, offer_kind ORDER BY place) AS INTEGER)
        AS position,
    offer_kind, name, price, stock, price_text
FROM page_offers
QUALIFY offer_kind = max(offer_kind) OVER (PARTITION BY run_at, url)
