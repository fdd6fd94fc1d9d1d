-- Reference result of the head_tail query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records),
h AS (SELECT * FROM recs ORDER BY transaction_id LIMIT 5),
t AS (SELECT * FROM recs ORDER BY transaction_id DESC LIMIT 5)
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER) AS pos, transaction_id, customer_id, account_balance, transaction_type, transaction_amount FROM h
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER), transaction_id, customer_id, account_balance, transaction_type, transaction_amount FROM t
