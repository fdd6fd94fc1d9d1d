-- Reference result of the inconsistency_by_label query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), bal AS (
  SELECT transaction_id, anomaly, CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END AS ttype,
    CASE CASE lower(trim(transaction_type)) WHEN 'deposit' THEN 'Deposit' WHEN 'transfer' THEN 'Transfer' WHEN 'withdrawal' THEN 'Withdrawal' END
      WHEN 'Deposit' THEN abs((account_balance_after_transaction - account_balance) - transaction_amount)
      WHEN 'Withdrawal' THEN abs((account_balance_after_transaction - account_balance) + transaction_amount)
    END AS residual
  FROM recs
), flags AS (SELECT * FROM (VALUES (false), (true)) t(inconsistent)),
c AS (SELECT coalesce(residual > 1, false) AS inconsistent, count(*) FILTER (WHERE anomaly = -1) AS label_neg,
             count(*) FILTER (WHERE anomaly = 1) AS label_pos FROM bal GROUP BY 1)
SELECT f.inconsistent, coalesce(label_neg, 0) AS label_neg, coalesce(label_pos, 0) AS label_pos
FROM flags f LEFT JOIN c USING (inconsistent)
