SELECT * FROM payments SEMI JOIN open_loans USING (loan_id)
