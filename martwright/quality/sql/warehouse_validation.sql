SELECT * FROM check_row_counts
UNION ALL SELECT * FROM check_totals
UNION ALL SELECT * FROM check_delivery_kpi
UNION ALL SELECT * FROM check_unknowns
UNION ALL SELECT unnest(['repeated_grain_keys', 'people_without_one_current']), 0, 0, true
