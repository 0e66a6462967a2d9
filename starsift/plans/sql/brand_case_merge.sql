SELECT brand, first_value(brand) OVER (family ORDER BY count(*) DESC, brand) AS canonical_brand,
    count(*) AS spelling_count, (sum(count(*)) OVER family)::BIGINT AS brand_count
FROM reviews WHERE brand IS NOT NULL GROUP BY brand
WINDOW family AS (PARTITION BY lower(regexp_replace(brand, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')))
