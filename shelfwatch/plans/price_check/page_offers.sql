-- The variant and base offers of each detail page, before one kind is chosen.
-- uses: detail_payloads
WITH entries AS (
    SELECT run_at, url, component ->> 'name' AS component_name, entry, [i, j] AS place
    FROM detail_payloads,
        unnest(payload -> '$.components[*]') WITH ORDINALITY AS components(component, i),
        unnest(component -> '$.data[*]') WITH ORDINALITY AS entries(entry, j)
), offers AS (
    SELECT run_at, url, list_append(place, k) AS place, 'variant' AS offer_kind,
        child ->> 'productName' AS name,
        child ->> 'price' AS price_text,
        child ->> '$.stock.stock' AS stock
    FROM entries, unnest(entry -> '$.children[*]') WITH ORDINALITY AS children(child, k)
    WHERE component_name = 'new_variant_options' AND len(entry -> '$.children[*]') > 1
    UNION ALL
    SELECT run_at, url, place, 'base',
        entry ->> 'name', entry ->> '$.price.value', entry ->> '$.stock.value'
    FROM entries
    WHERE component_name = 'product_content'
)
SELECT *, try_cast(regexp_extract(price_text, '^ *\d{1,15} *$') AS BIGINT) AS price FROM offers
