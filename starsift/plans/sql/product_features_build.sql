SELECT * EXCLUDE (side) FROM {products_by_side} WHERE side = 'reference'
