-- Reference result of the redelivery_dedup query (DuckDB dialect).
WITH g AS (
  SELECT delivery_id, transaction_id, batch_id, received_at,
         row_number() OVER (PARTITION BY transaction_id, customer_id, first_name, last_name, age, gender, address, contact_number, email, account_type, account_balance, date_of_account_opening, last_transaction_date, transaction_date, transaction_type, transaction_amount, account_balance_after_transaction, branch_id, loan_id, loan_amount, loan_type, interest_rate, loan_term, approval_rejection_date, loan_status, card_id, card_type, credit_limit, credit_card_balance, minimum_payment_due, payment_due_date, last_credit_card_payment_date, rewards_points, feedback_id, feedback_date, feedback_type, resolution_status, resolution_date, anomaly, channel ORDER BY received_at, delivery_id) AS rn,
         count(*) OVER (PARTITION BY transaction_id, customer_id, first_name, last_name, age, gender, address, contact_number, email, account_type, account_balance, date_of_account_opening, last_transaction_date, transaction_date, transaction_type, transaction_amount, account_balance_after_transaction, branch_id, loan_id, loan_amount, loan_type, interest_rate, loan_term, approval_rejection_date, loan_status, card_id, card_type, credit_limit, credit_card_balance, minimum_payment_due, payment_due_date, last_credit_card_payment_date, rewards_points, feedback_id, feedback_date, feedback_type, resolution_status, resolution_date, anomaly, channel) AS copies
  FROM record_batches)
SELECT delivery_id, transaction_id, batch_id, received_at, copies FROM g WHERE rn = 1
