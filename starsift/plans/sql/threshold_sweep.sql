SELECT * EXCLUDE (is_test) FROM {threshold_scores} WHERE NOT is_test
