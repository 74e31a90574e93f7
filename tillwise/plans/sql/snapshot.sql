SELECT DATE '2025-01-31' AS snapshot_date
