-- Reference result of the value_counts query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), n AS (SELECT count(*) AS n FROM recs)
SELECT 'gender' AS column_name, CASE lower(trim(gender)) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' WHEN 'other' THEN 'Other' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'account_type' AS column_name, CASE lower(trim(account_type)) WHEN 'current' THEN 'Current' WHEN 'savings' THEN 'Savings' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'transaction_type' AS column_name, CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'loan_type' AS column_name, CASE lower(trim(loan_type)) WHEN 'auto' THEN 'Auto' WHEN 'mortgage' THEN 'Mortgage' WHEN 'personal' THEN 'Personal' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'loan_status' AS column_name, CASE lower(trim(loan_status)) WHEN 'approved' THEN 'Approved' WHEN 'closed' THEN 'Closed' WHEN 'rejected' THEN 'Rejected' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'card_type' AS column_name, CASE lower(trim(card_type)) WHEN 'amex' THEN 'AMEX' WHEN 'mastercard' THEN 'MasterCard' WHEN 'visa' THEN 'Visa' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'feedback_type' AS column_name, CASE lower(trim(feedback_type)) WHEN 'complaint' THEN 'Complaint' WHEN 'praise' THEN 'Praise' WHEN 'suggestion' THEN 'Suggestion' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'resolution_status' AS column_name, CASE lower(trim(resolution_status)) WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'channel' AS column_name, CASE lower(trim(channel)) WHEN 'atm' THEN 'ATM' WHEN 'branch' THEN 'Branch' WHEN 'mobile' THEN 'Mobile' WHEN 'online' THEN 'Online' END AS value, count(*) AS count, count(*) / any_value(n.n) AS share FROM recs, n GROUP BY 2
UNION ALL
SELECT 'anomaly', CASE WHEN anomaly IN (-1, 1) THEN CAST(anomaly AS VARCHAR) END, count(*), count(*) / any_value(n.n) FROM recs, n GROUP BY 2
