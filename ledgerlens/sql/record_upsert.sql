-- Reference result of the record_upsert query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records),
d AS (SELECT * EXCLUDE (batch_id, received_at, delivery_id), delivery_id, received_at, 1 AS src FROM record_batches),
b AS (SELECT *, CAST(NULL AS BIGINT) AS delivery_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, 0 AS src FROM recs),
u AS (SELECT * FROM b UNION ALL BY NAME SELECT * FROM d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY src DESC, received_at DESC NULLS LAST, delivery_id DESC NULLS LAST) AS rn FROM u)
SELECT * EXCLUDE (rn, src, received_at) FROM ranked WHERE rn = 1
