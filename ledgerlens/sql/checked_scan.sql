-- Reference result of the checked_scan query (DuckDB dialect).
SELECT transaction_id, account_balance, transaction_amount, loan_amount, credit_limit, credit_card_balance FROM bank_records
