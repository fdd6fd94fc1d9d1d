-- Reference result of the skewness query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), raw AS (
  SELECT *, CASE WHEN credit_limit = 0 THEN NULL ELSE credit_card_balance / credit_limit END AS cc_raw,
         CASE WHEN account_balance = 0 THEN NULL ELSE transaction_amount / account_balance END AS tb_raw,
         CASE WHEN account_balance = 0 THEN NULL ELSE loan_amount / account_balance END AS lb_raw
  FROM recs
)
SELECT 'age' AS column_name, count(age) AS n, CASE WHEN count(age) >= 3 AND var_pop(age) > 0 THEN skewness(age) END AS skew FROM raw
UNION ALL
SELECT 'account_balance' AS column_name, count(account_balance) AS n, CASE WHEN count(account_balance) >= 3 AND var_pop(account_balance) > 0 THEN skewness(account_balance) END AS skew FROM raw
UNION ALL
SELECT 'transaction_amount' AS column_name, count(transaction_amount) AS n, CASE WHEN count(transaction_amount) >= 3 AND var_pop(transaction_amount) > 0 THEN skewness(transaction_amount) END AS skew FROM raw
UNION ALL
SELECT 'account_balance_after_transaction' AS column_name, count(account_balance_after_transaction) AS n, CASE WHEN count(account_balance_after_transaction) >= 3 AND var_pop(account_balance_after_transaction) > 0 THEN skewness(account_balance_after_transaction) END AS skew FROM raw
UNION ALL
SELECT 'loan_amount' AS column_name, count(loan_amount) AS n, CASE WHEN count(loan_amount) >= 3 AND var_pop(loan_amount) > 0 THEN skewness(loan_amount) END AS skew FROM raw
UNION ALL
SELECT 'interest_rate' AS column_name, count(interest_rate) AS n, CASE WHEN count(interest_rate) >= 3 AND var_pop(interest_rate) > 0 THEN skewness(interest_rate) END AS skew FROM raw
UNION ALL
SELECT 'loan_term' AS column_name, count(loan_term) AS n, CASE WHEN count(loan_term) >= 3 AND var_pop(loan_term) > 0 THEN skewness(loan_term) END AS skew FROM raw
UNION ALL
SELECT 'credit_limit' AS column_name, count(credit_limit) AS n, CASE WHEN count(credit_limit) >= 3 AND var_pop(credit_limit) > 0 THEN skewness(credit_limit) END AS skew FROM raw
UNION ALL
SELECT 'credit_card_balance' AS column_name, count(credit_card_balance) AS n, CASE WHEN count(credit_card_balance) >= 3 AND var_pop(credit_card_balance) > 0 THEN skewness(credit_card_balance) END AS skew FROM raw
UNION ALL
SELECT 'minimum_payment_due' AS column_name, count(minimum_payment_due) AS n, CASE WHEN count(minimum_payment_due) >= 3 AND var_pop(minimum_payment_due) > 0 THEN skewness(minimum_payment_due) END AS skew FROM raw
UNION ALL
SELECT 'rewards_points' AS column_name, count(rewards_points) AS n, CASE WHEN count(rewards_points) >= 3 AND var_pop(rewards_points) > 0 THEN skewness(rewards_points) END AS skew FROM raw
UNION ALL
SELECT 'cc_utilization' AS column_name, count(cc_raw) AS n, CASE WHEN count(cc_raw) >= 3 AND var_pop(cc_raw) > 0 THEN skewness(cc_raw) END AS skew FROM raw
UNION ALL
SELECT 'transaction_to_balance_ratio' AS column_name, count(tb_raw) AS n, CASE WHEN count(tb_raw) >= 3 AND var_pop(tb_raw) > 0 THEN skewness(tb_raw) END AS skew FROM raw
UNION ALL
SELECT 'loan_to_balance_ratio' AS column_name, count(lb_raw) AS n, CASE WHEN count(lb_raw) >= 3 AND var_pop(lb_raw) > 0 THEN skewness(lb_raw) END AS skew FROM raw
