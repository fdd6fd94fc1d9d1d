-- Reference result of the null_counts query (DuckDB dialect).
SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'contact_number' AS column_name, count(*) FILTER (WHERE contact_number IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'account_type' AS column_name, count(*) FILTER (WHERE account_type IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'account_balance' AS column_name, count(*) FILTER (WHERE account_balance IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'date_of_account_opening' AS column_name, count(*) FILTER (WHERE date_of_account_opening IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'last_transaction_date' AS column_name, count(*) FILTER (WHERE last_transaction_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'transaction_type' AS column_name, count(*) FILTER (WHERE transaction_type IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'transaction_amount' AS column_name, count(*) FILTER (WHERE transaction_amount IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'account_balance_after_transaction' AS column_name, count(*) FILTER (WHERE account_balance_after_transaction IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'loan_amount' AS column_name, count(*) FILTER (WHERE loan_amount IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'loan_type' AS column_name, count(*) FILTER (WHERE loan_type IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'interest_rate' AS column_name, count(*) FILTER (WHERE interest_rate IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'loan_term' AS column_name, count(*) FILTER (WHERE loan_term IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'approval_rejection_date' AS column_name, count(*) FILTER (WHERE approval_rejection_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'loan_status' AS column_name, count(*) FILTER (WHERE loan_status IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'card_id' AS column_name, count(*) FILTER (WHERE card_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'card_type' AS column_name, count(*) FILTER (WHERE card_type IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'credit_limit' AS column_name, count(*) FILTER (WHERE credit_limit IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'credit_card_balance' AS column_name, count(*) FILTER (WHERE credit_card_balance IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'minimum_payment_due' AS column_name, count(*) FILTER (WHERE minimum_payment_due IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'payment_due_date' AS column_name, count(*) FILTER (WHERE payment_due_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'last_credit_card_payment_date' AS column_name, count(*) FILTER (WHERE last_credit_card_payment_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'rewards_points' AS column_name, count(*) FILTER (WHERE rewards_points IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'feedback_id' AS column_name, count(*) FILTER (WHERE feedback_id IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'feedback_date' AS column_name, count(*) FILTER (WHERE feedback_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'feedback_type' AS column_name, count(*) FILTER (WHERE feedback_type IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'resolution_status' AS column_name, count(*) FILTER (WHERE resolution_status IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'resolution_date' AS column_name, count(*) FILTER (WHERE resolution_date IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'anomaly' AS column_name, count(*) FILTER (WHERE anomaly IS NULL) AS nulls, count(*) AS rows FROM bank_records
UNION ALL
SELECT 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS nulls, count(*) AS rows FROM bank_records
