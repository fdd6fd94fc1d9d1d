-- Reference result of the describe query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records)
SELECT 'age' AS column_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, CAST(max(age) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'account_balance' AS column_name, count(account_balance) AS n, avg(account_balance) AS mean, stddev_samp(account_balance) AS std, CAST(min(account_balance) AS DOUBLE) AS min, quantile_cont(account_balance, 0.25) AS q1, quantile_cont(account_balance, 0.5) AS median, quantile_cont(account_balance, 0.75) AS q3, CAST(max(account_balance) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'transaction_amount' AS column_name, count(transaction_amount) AS n, avg(transaction_amount) AS mean, stddev_samp(transaction_amount) AS std, CAST(min(transaction_amount) AS DOUBLE) AS min, quantile_cont(transaction_amount, 0.25) AS q1, quantile_cont(transaction_amount, 0.5) AS median, quantile_cont(transaction_amount, 0.75) AS q3, CAST(max(transaction_amount) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS column_name, count(account_balance_after_transaction) AS n, avg(account_balance_after_transaction) AS mean, stddev_samp(account_balance_after_transaction) AS std, CAST(min(account_balance_after_transaction) AS DOUBLE) AS min, quantile_cont(account_balance_after_transaction, 0.25) AS q1, quantile_cont(account_balance_after_transaction, 0.5) AS median, quantile_cont(account_balance_after_transaction, 0.75) AS q3, CAST(max(account_balance_after_transaction) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'loan_amount' AS column_name, count(loan_amount) AS n, avg(loan_amount) AS mean, stddev_samp(loan_amount) AS std, CAST(min(loan_amount) AS DOUBLE) AS min, quantile_cont(loan_amount, 0.25) AS q1, quantile_cont(loan_amount, 0.5) AS median, quantile_cont(loan_amount, 0.75) AS q3, CAST(max(loan_amount) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'interest_rate' AS column_name, count(interest_rate) AS n, avg(interest_rate) AS mean, stddev_samp(interest_rate) AS std, CAST(min(interest_rate) AS DOUBLE) AS min, quantile_cont(interest_rate, 0.25) AS q1, quantile_cont(interest_rate, 0.5) AS median, quantile_cont(interest_rate, 0.75) AS q3, CAST(max(interest_rate) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'loan_term' AS column_name, count(loan_term) AS n, avg(loan_term) AS mean, stddev_samp(loan_term) AS std, CAST(min(loan_term) AS DOUBLE) AS min, quantile_cont(loan_term, 0.25) AS q1, quantile_cont(loan_term, 0.5) AS median, quantile_cont(loan_term, 0.75) AS q3, CAST(max(loan_term) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'credit_limit' AS column_name, count(credit_limit) AS n, avg(credit_limit) AS mean, stddev_samp(credit_limit) AS std, CAST(min(credit_limit) AS DOUBLE) AS min, quantile_cont(credit_limit, 0.25) AS q1, quantile_cont(credit_limit, 0.5) AS median, quantile_cont(credit_limit, 0.75) AS q3, CAST(max(credit_limit) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'credit_card_balance' AS column_name, count(credit_card_balance) AS n, avg(credit_card_balance) AS mean, stddev_samp(credit_card_balance) AS std, CAST(min(credit_card_balance) AS DOUBLE) AS min, quantile_cont(credit_card_balance, 0.25) AS q1, quantile_cont(credit_card_balance, 0.5) AS median, quantile_cont(credit_card_balance, 0.75) AS q3, CAST(max(credit_card_balance) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'minimum_payment_due' AS column_name, count(minimum_payment_due) AS n, avg(minimum_payment_due) AS mean, stddev_samp(minimum_payment_due) AS std, CAST(min(minimum_payment_due) AS DOUBLE) AS min, quantile_cont(minimum_payment_due, 0.25) AS q1, quantile_cont(minimum_payment_due, 0.5) AS median, quantile_cont(minimum_payment_due, 0.75) AS q3, CAST(max(minimum_payment_due) AS DOUBLE) AS max FROM recs
UNION ALL
SELECT 'rewards_points' AS column_name, count(rewards_points) AS n, avg(rewards_points) AS mean, stddev_samp(rewards_points) AS std, CAST(min(rewards_points) AS DOUBLE) AS min, quantile_cont(rewards_points, 0.25) AS q1, quantile_cont(rewards_points, 0.5) AS median, quantile_cont(rewards_points, 0.75) AS q3, CAST(max(rewards_points) AS DOUBLE) AS max FROM recs
