"""Point-in-time data: account history, fact table corrections and their audit trail."""
