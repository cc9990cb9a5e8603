FROM own_products
WHERE source_status = 'SOURCE'
    AND NOT regexp_matches(lower(product_name), 'nuvako|1nterstellar|test')
    AND l1_category_name NOT IN (
        'Special Deals [OFF]', 'Official Merchandise', '[OFF} Kesehatan',
        'Nuvako Kitchen ( Raw Material )', 'Internal Warehouse', 'Diskon s.d 40%', 'Tiket',
        'Voucher Langganan'
    )
