-- Reference result of the record_ids query (DuckDB dialect).
SELECT CAST(row_number() OVER (ORDER BY transaction_id) - 1 AS BIGINT) AS record_id, transaction_id
FROM (SELECT DISTINCT transaction_id FROM bank_records)
