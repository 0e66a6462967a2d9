SELECT * EXCLUDE (side) FROM {risk_by_side} WHERE side = 'reference'
