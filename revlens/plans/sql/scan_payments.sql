SELECT * FROM finance_payments
