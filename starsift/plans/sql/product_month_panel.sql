SELECT * EXCLUDE (side, declines, sales_drop_risk) FROM {panel_by_side} WHERE side = 'reference'
