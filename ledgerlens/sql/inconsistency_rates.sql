-- Reference result of the inconsistency_rates query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), bal AS (
  SELECT transaction_id, anomaly, CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END AS ttype,
    CASE CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END
      WHEN 'Deposit' THEN abs((account_balance_after_transaction - account_balance) - transaction_amount)
      WHEN 'Withdrawal' THEN abs((account_balance_after_transaction - account_balance) + transaction_amount)
    END AS residual
  FROM recs
), flagged AS (SELECT ttype, residual, coalesce(residual > 1, false) AS inc FROM bal)
SELECT ttype AS transaction_type, count(*) AS rows, count(residual) AS with_residual,
       count(*) FILTER (WHERE inc) AS inconsistent, (count(*) FILTER (WHERE inc)) / count(*) AS rate
FROM flagged GROUP BY ttype
UNION ALL
SELECT 'All', count(*), count(residual), count(*) FILTER (WHERE inc), (count(*) FILTER (WHERE inc)) / count(*) FROM flagged
