-- Reference result of the temporal_features query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), a AS (SELECT max(greatest(coalesce(CASE WHEN regexp_full_match(trim(date_of_account_opening), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(date_of_account_opening), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_account_opening), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(date_of_account_opening), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(last_transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_transaction_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(approval_rejection_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(approval_rejection_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(approval_rejection_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(approval_rejection_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(payment_due_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(payment_due_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(payment_due_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(payment_due_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_credit_card_payment_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_credit_card_payment_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(feedback_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(feedback_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(feedback_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(feedback_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'), coalesce(CASE WHEN regexp_full_match(trim(resolution_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(resolution_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(resolution_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(resolution_date), '%m/%d/%Y') AS DATE) END, DATE '0001-01-01'))) AS anchor FROM recs)
SELECT transaction_id, round_even(date_diff('day', CASE WHEN regexp_full_match(trim(date_of_account_opening), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(date_of_account_opening), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_account_opening), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(date_of_account_opening), '%m/%d/%Y') AS DATE) END, anchor) / 365.0, 1) AS account_age_years,
       CAST(date_diff('day', CASE WHEN regexp_full_match(trim(last_transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(last_transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(last_transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(last_transaction_date), '%m/%d/%Y') AS DATE) END, anchor) AS INTEGER) AS days_since_last_transaction
FROM recs, a
