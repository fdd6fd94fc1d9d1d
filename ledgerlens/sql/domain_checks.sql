-- Reference result of the domain_checks query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records)
SELECT 'age_under_17' AS rule, count(*) FILTER (WHERE age < 17) AS violations, (count(*) FILTER (WHERE age < 17)) / count(*) AS share FROM recs
UNION ALL SELECT 'card_over_limit', count(*) FILTER (WHERE credit_card_balance > credit_limit), (count(*) FILTER (WHERE credit_card_balance > credit_limit)) / count(*) FROM recs
UNION ALL SELECT 'rate_out_of_range', count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 100), (count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 100)) / count(*) FROM recs
