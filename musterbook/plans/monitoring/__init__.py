"""Feed health monitoring based on the ledger and the folder listings."""
