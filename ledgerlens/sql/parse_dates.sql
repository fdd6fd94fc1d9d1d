-- Reference result of the parse_dates query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records)
SELECT 'date_of_account_opening' AS column_name, count(*) FILTER (WHERE date_of_account_opening IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(date_of_account_opening), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(date_of_account_opening), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_account_opening), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(date_of_account_opening), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE date_of_account_opening IS NOT NULL AND (CASE WHEN regexp_full_match(trim(date_of_account_opening), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(date_of_account_opening), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_account_opening), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(date_of_account_opening), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'last_transaction_date' AS column_name, count(*) FILTER (WHERE last_transaction_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(last_transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_transaction_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE last_transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(last_transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_transaction_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'approval_rejection_date' AS column_name, count(*) FILTER (WHERE approval_rejection_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(approval_rejection_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(approval_rejection_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(approval_rejection_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(approval_rejection_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE approval_rejection_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(approval_rejection_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(approval_rejection_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(approval_rejection_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(approval_rejection_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'payment_due_date' AS column_name, count(*) FILTER (WHERE payment_due_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(payment_due_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(payment_due_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(payment_due_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(payment_due_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE payment_due_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(payment_due_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(payment_due_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(payment_due_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(payment_due_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'last_credit_card_payment_date' AS column_name, count(*) FILTER (WHERE last_credit_card_payment_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE last_credit_card_payment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'feedback_date' AS column_name, count(*) FILTER (WHERE feedback_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(feedback_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(feedback_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(feedback_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(feedback_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE feedback_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(feedback_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(feedback_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(feedback_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(feedback_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
UNION ALL
SELECT 'resolution_date' AS column_name, count(*) FILTER (WHERE resolution_date IS NULL) AS nulls, count(CASE WHEN regexp_full_match(trim(resolution_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(resolution_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(resolution_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(resolution_date), '%m/%d/%Y') AS DATE) END) AS parsed, count(*) FILTER (WHERE resolution_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(resolution_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(resolution_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(resolution_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(resolution_date), '%m/%d/%Y') AS DATE) END) IS NULL) AS failed FROM recs
