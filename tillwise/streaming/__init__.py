"""Structured Streaming jobs that keep metrics up to date between batch runs.

Late orders must not be dropped and duplicates can arrive arbitrarily late, so watermarks cannot be
used to evict state. State that grows with orders or customers is instead kept in sorted Parquet
tables, where each micro-batch reads only the pages containing its keys. After each batch run,
start the jobs in a new directory from the new baseline.
"""
