-- Reference result of the label_encode query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), c AS (SELECT transaction_id, CASE lower(trim(account_type)) WHEN 'current' THEN 'Current' WHEN 'savings' THEN 'Savings' END AS account_type, CASE lower(trim(resolution_status)) WHEN 'pending' THEN 'Pending' WHEN 'resolved' THEN 'Resolved' END AS resolution_status FROM recs)
SELECT transaction_id, account_type,
  CAST(CASE WHEN account_type IS NOT NULL THEN dense_rank() OVER (ORDER BY account_type) - 1 END AS INTEGER) AS account_type_code,
  resolution_status,
  CAST(CASE WHEN resolution_status IS NOT NULL THEN dense_rank() OVER (ORDER BY resolution_status) - 1 END AS INTEGER) AS resolution_status_code
FROM c
