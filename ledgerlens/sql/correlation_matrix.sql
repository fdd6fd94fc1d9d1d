-- Reference result of the correlation_matrix query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records)
SELECT 'age' AS col_a, 'account_balance' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND account_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND account_balance IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE account_balance IS NOT NULL) > 0 AND var_pop(account_balance) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, account_balance) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'transaction_amount' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND transaction_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND transaction_amount IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE transaction_amount IS NOT NULL) > 0 AND var_pop(transaction_amount) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, transaction_amount) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'account_balance_after_transaction' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND account_balance_after_transaction IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND account_balance_after_transaction IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 AND var_pop(account_balance_after_transaction) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, account_balance_after_transaction) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'loan_amount' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND loan_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE loan_amount IS NOT NULL) > 0 AND var_pop(loan_amount) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, loan_amount) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'interest_rate' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND interest_rate IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND interest_rate IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE interest_rate IS NOT NULL) > 0 AND var_pop(interest_rate) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, interest_rate) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, loan_term) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'age' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE age IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(age) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE age IS NOT NULL) > 0 THEN corr(age, anomaly) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'transaction_amount' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND transaction_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND transaction_amount IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE transaction_amount IS NOT NULL) > 0 AND var_pop(transaction_amount) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, transaction_amount) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'account_balance_after_transaction' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND account_balance_after_transaction IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND account_balance_after_transaction IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 AND var_pop(account_balance_after_transaction) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, account_balance_after_transaction) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'loan_amount' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND loan_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE loan_amount IS NOT NULL) > 0 AND var_pop(loan_amount) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, loan_amount) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'interest_rate' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND interest_rate IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND interest_rate IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE interest_rate IS NOT NULL) > 0 AND var_pop(interest_rate) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, interest_rate) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, loan_term) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'account_balance' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE account_balance IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(account_balance) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE account_balance IS NOT NULL) > 0 THEN corr(account_balance, anomaly) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'account_balance_after_transaction' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND account_balance_after_transaction IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND account_balance_after_transaction IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 AND var_pop(account_balance_after_transaction) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, account_balance_after_transaction) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'loan_amount' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND loan_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE loan_amount IS NOT NULL) > 0 AND var_pop(loan_amount) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, loan_amount) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'interest_rate' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND interest_rate IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND interest_rate IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE interest_rate IS NOT NULL) > 0 AND var_pop(interest_rate) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, interest_rate) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, loan_term) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'transaction_amount' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE transaction_amount IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE transaction_amount IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(transaction_amount) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE transaction_amount IS NOT NULL) > 0 THEN corr(transaction_amount, anomaly) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'loan_amount' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND loan_amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND loan_amount IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE loan_amount IS NOT NULL) > 0 AND var_pop(loan_amount) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, loan_amount) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'interest_rate' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND interest_rate IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND interest_rate IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE interest_rate IS NOT NULL) > 0 AND var_pop(interest_rate) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, interest_rate) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, loan_term) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'account_balance_after_transaction' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE account_balance_after_transaction IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(account_balance_after_transaction) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE account_balance_after_transaction IS NOT NULL) > 0 THEN corr(account_balance_after_transaction, anomaly) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'interest_rate' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND interest_rate IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND interest_rate IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE interest_rate IS NOT NULL) > 0 AND var_pop(interest_rate) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, interest_rate) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, loan_term) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'loan_amount' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE loan_amount IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_amount IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(loan_amount) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE loan_amount IS NOT NULL) > 0 THEN corr(loan_amount, anomaly) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'loan_term' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND loan_term IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND loan_term IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE loan_term IS NOT NULL) > 0 AND var_pop(loan_term) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, loan_term) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'interest_rate' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE interest_rate IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE interest_rate IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(interest_rate) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE interest_rate IS NOT NULL) > 0 THEN corr(interest_rate, anomaly) END AS r FROM recs
UNION ALL
SELECT 'loan_term' AS col_a, 'credit_limit' AS col_b, count(*) FILTER (WHERE loan_term IS NOT NULL AND credit_limit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_term IS NOT NULL AND credit_limit IS NOT NULL) >= 2 AND var_pop(loan_term) FILTER (WHERE credit_limit IS NOT NULL) > 0 AND var_pop(credit_limit) FILTER (WHERE loan_term IS NOT NULL) > 0 THEN corr(loan_term, credit_limit) END AS r FROM recs
UNION ALL
SELECT 'loan_term' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE loan_term IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_term IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(loan_term) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE loan_term IS NOT NULL) > 0 THEN corr(loan_term, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'loan_term' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE loan_term IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_term IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(loan_term) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE loan_term IS NOT NULL) > 0 THEN corr(loan_term, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'loan_term' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE loan_term IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_term IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(loan_term) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE loan_term IS NOT NULL) > 0 THEN corr(loan_term, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'loan_term' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE loan_term IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE loan_term IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(loan_term) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE loan_term IS NOT NULL) > 0 THEN corr(loan_term, anomaly) END AS r FROM recs
UNION ALL
SELECT 'credit_limit' AS col_a, 'credit_card_balance' AS col_b, count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_card_balance IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND credit_card_balance IS NOT NULL) >= 2 AND var_pop(credit_limit) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 AND var_pop(credit_card_balance) FILTER (WHERE credit_limit IS NOT NULL) > 0 THEN corr(credit_limit, credit_card_balance) END AS r FROM recs
UNION ALL
SELECT 'credit_limit' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE credit_limit IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(credit_limit) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE credit_limit IS NOT NULL) > 0 THEN corr(credit_limit, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'credit_limit' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE credit_limit IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(credit_limit) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE credit_limit IS NOT NULL) > 0 THEN corr(credit_limit, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'credit_limit' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE credit_limit IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_limit IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(credit_limit) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE credit_limit IS NOT NULL) > 0 THEN corr(credit_limit, anomaly) END AS r FROM recs
UNION ALL
SELECT 'credit_card_balance' AS col_a, 'minimum_payment_due' AS col_b, count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND minimum_payment_due IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND minimum_payment_due IS NOT NULL) >= 2 AND var_pop(credit_card_balance) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 AND var_pop(minimum_payment_due) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 THEN corr(credit_card_balance, minimum_payment_due) END AS r FROM recs
UNION ALL
SELECT 'credit_card_balance' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(credit_card_balance) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 THEN corr(credit_card_balance, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'credit_card_balance' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE credit_card_balance IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(credit_card_balance) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE credit_card_balance IS NOT NULL) > 0 THEN corr(credit_card_balance, anomaly) END AS r FROM recs
UNION ALL
SELECT 'minimum_payment_due' AS col_a, 'rewards_points' AS col_b, count(*) FILTER (WHERE minimum_payment_due IS NOT NULL AND rewards_points IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE minimum_payment_due IS NOT NULL AND rewards_points IS NOT NULL) >= 2 AND var_pop(minimum_payment_due) FILTER (WHERE rewards_points IS NOT NULL) > 0 AND var_pop(rewards_points) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 THEN corr(minimum_payment_due, rewards_points) END AS r FROM recs
UNION ALL
SELECT 'minimum_payment_due' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE minimum_payment_due IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE minimum_payment_due IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(minimum_payment_due) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE minimum_payment_due IS NOT NULL) > 0 THEN corr(minimum_payment_due, anomaly) END AS r FROM recs
UNION ALL
SELECT 'rewards_points' AS col_a, 'anomaly' AS col_b, count(*) FILTER (WHERE rewards_points IS NOT NULL AND anomaly IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE rewards_points IS NOT NULL AND anomaly IS NOT NULL) >= 2 AND var_pop(rewards_points) FILTER (WHERE anomaly IS NOT NULL) > 0 AND var_pop(anomaly) FILTER (WHERE rewards_points IS NOT NULL) > 0 THEN corr(rewards_points, anomaly) END AS r FROM recs
