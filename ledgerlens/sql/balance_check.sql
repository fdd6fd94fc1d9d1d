-- Reference result of the balance_check query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), bal AS (
  SELECT transaction_id, anomaly, CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END AS ttype,
    CASE CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END
      WHEN 'Deposit' THEN abs((account_balance_after_transaction - account_balance) - transaction_amount)
      WHEN 'Withdrawal' THEN abs((account_balance_after_transaction - account_balance) + transaction_amount)
    END AS residual
  FROM recs
)
SELECT transaction_id, residual, coalesce(residual > 1, false) AS inconsistent FROM bal
