-- Reference result of the customer_summary query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), bal AS (
  SELECT transaction_id, anomaly, CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END AS ttype,
    CASE CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END
      WHEN 'Deposit' THEN abs((account_balance_after_transaction - account_balance) - transaction_amount)
      WHEN 'Withdrawal' THEN abs((account_balance_after_transaction - account_balance) + transaction_amount)
    END AS residual
  FROM recs
)
SELECT r.customer_id, count(*) AS records, count(DISTINCT r.branch_id) AS branches, sum(r.transaction_amount) AS total_amount,
       max(r.transaction_amount) AS max_amount, max(CASE WHEN regexp_full_match(trim(r.transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(r.transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(r.transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(r.transaction_date), '%m/%d/%Y') AS DATE) END) AS last_date,
       count(*) FILTER (WHERE coalesce(b.residual > 1, false)) AS inconsistent
FROM recs r JOIN bal b USING (transaction_id) GROUP BY r.customer_id
