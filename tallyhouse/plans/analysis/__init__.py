"""Detection of errors and missing data in the ledger, and forecasting."""
