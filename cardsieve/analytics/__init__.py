"""Reports on transactions, clients and fraud hits."""
