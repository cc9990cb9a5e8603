-- uses: resolve_brand
FROM resolve_brand WHERE contains(lower(listing_name), brand_name)
