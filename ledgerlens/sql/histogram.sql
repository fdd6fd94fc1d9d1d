-- Reference result of the histogram query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records),
vals AS (SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM recs WHERE age IS NOT NULL UNION ALL SELECT 'account_balance' AS column_name, CAST(account_balance AS DOUBLE) AS v FROM recs WHERE account_balance IS NOT NULL UNION ALL SELECT 'transaction_amount' AS column_name, CAST(transaction_amount AS DOUBLE) AS v FROM recs WHERE transaction_amount IS NOT NULL UNION ALL SELECT 'account_balance_after_transaction' AS column_name, CAST(account_balance_after_transaction AS DOUBLE) AS v FROM recs WHERE account_balance_after_transaction IS NOT NULL UNION ALL SELECT 'loan_amount' AS column_name, CAST(loan_amount AS DOUBLE) AS v FROM recs WHERE loan_amount IS NOT NULL UNION ALL SELECT 'interest_rate' AS column_name, CAST(interest_rate AS DOUBLE) AS v FROM recs WHERE interest_rate IS NOT NULL UNION ALL SELECT 'loan_term' AS column_name, CAST(loan_term AS DOUBLE) AS v FROM recs WHERE loan_term IS NOT NULL UNION ALL SELECT 'credit_limit' AS column_name, CAST(credit_limit AS DOUBLE) AS v FROM recs WHERE credit_limit IS NOT NULL UNION ALL SELECT 'credit_card_balance' AS column_name, CAST(credit_card_balance AS DOUBLE) AS v FROM recs WHERE credit_card_balance IS NOT NULL UNION ALL SELECT 'minimum_payment_due' AS column_name, CAST(minimum_payment_due AS DOUBLE) AS v FROM recs WHERE minimum_payment_due IS NOT NULL UNION ALL SELECT 'rewards_points' AS column_name, CAST(rewards_points AS DOUBLE) AS v FROM recs WHERE rewards_points IS NOT NULL),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM vals GROUP BY 1),
b AS (SELECT v.column_name, CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v - r.lo) / ((r.hi - r.lo) / 30.0)) AS INTEGER) + 1, 30) END AS bin FROM vals v JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM r)
SELECT g.column_name, g.bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30.0) END AS lo,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 30.0) END AS hi,
  coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)
