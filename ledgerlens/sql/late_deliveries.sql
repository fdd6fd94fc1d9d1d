-- Reference result of the late_deliveries query (DuckDB dialect).
WITH p AS (SELECT batch_id, received_at, CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(transaction_date), '%m/%d/%Y') AS DATE) END AS d FROM record_batches),
l AS (SELECT *, date_diff('day', d, CAST(timezone('UTC', received_at) AS DATE)) AS lag FROM p)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS bad_dates, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, min(received_at) AS first_received, max(received_at) AS last_received
FROM l GROUP BY batch_id
