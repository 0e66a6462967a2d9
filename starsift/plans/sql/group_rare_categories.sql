SELECT row_no,
    if(count(product_name) OVER (PARTITION BY product_name) BETWEEN 1 AND 5, 'Otros', product_name) AS product_name,
    if(count(brand) OVER (PARTITION BY brand) BETWEEN 1 AND 5, 'Otros', brand) AS brand,
    if(count(primary_category) OVER (PARTITION BY primary_category) BETWEEN 1 AND 5, 'Otros', primary_category)
        AS primary_category
FROM reviews
