-- uses: detail_offers
WITH levels AS (
    SELECT url, name, run_at, max(units) AS level,
        lag(max(units)) OVER (PARTITION BY url, name ORDER BY run_at) AS before
    FROM (
        SELECT *, try_cast(regexp_extract(stock, '^ *\d{1,15} *$') AS BIGINT) AS units
        FROM detail_offers
    )
    WHERE name IS NOT NULL AND units IS NOT NULL
    GROUP BY url, name, run_at
)
SELECT url, name, count(*) AS observations,
    sum(if(level < before, before - level, 0))::BIGINT AS units_down,
    sum(if(level > before, level - before, 0))::BIGINT AS units_up,
    count(*) FILTER (before > 0 AND level = 0) AS stock_outs,
    arg_max(level, run_at) AS last_stock
FROM levels
GROUP BY url, name
HAVING count(*) > 1
