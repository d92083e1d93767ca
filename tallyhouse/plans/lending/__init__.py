"""Loan repayments, realized returns and overdue risk."""
