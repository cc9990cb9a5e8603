-- Every listing of every shop page, as JSON.
-- uses: shop_page_payloads
SELECT run_at, shop_id, showcase_id, page, CAST(place AS INTEGER) AS position, item
FROM shop_page_payloads, unnest(payload -> '$.data[*]') WITH ORDINALITY AS items(item, place)
