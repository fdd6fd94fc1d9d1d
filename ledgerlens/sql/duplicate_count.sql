-- Reference result of the duplicate_count query (DuckDB dialect).
SELECT (SELECT count(*) FROM bank_records) AS rows,
       (SELECT count(*) FROM bank_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_records)) AS repeats,
       (SELECT count(*) FROM (SELECT transaction_id FROM bank_records GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
