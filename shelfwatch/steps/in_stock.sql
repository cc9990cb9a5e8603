-- uses: offers_with_fallback
FROM offers_with_fallback WHERE try_cast(regexp_extract(stock, '^ *\d{1,15} *$') AS BIGINT) > 50
