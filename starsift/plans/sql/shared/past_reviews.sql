-- The history with its derived columns.
SELECT * FROM {all_reviews} WHERE side = 'reference'
