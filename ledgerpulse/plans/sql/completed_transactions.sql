SELECT * FROM bank_transactions WHERE transactions_state = 'COMPLETED'
