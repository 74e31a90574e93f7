SELECT DATE '2025-02-28' AS snapshot_date
