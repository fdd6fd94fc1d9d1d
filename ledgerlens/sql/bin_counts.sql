-- Reference result of the bin_counts query (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM bank_records), raw AS (
  SELECT *, CASE WHEN credit_limit = 0 THEN NULL ELSE credit_card_balance / credit_limit END AS cc_raw,
         CASE WHEN account_balance = 0 THEN NULL ELSE transaction_amount / account_balance END AS tb_raw,
         CASE WHEN account_balance = 0 THEN NULL ELSE loan_amount / account_balance END AS lb_raw
  FROM recs
), med AS (SELECT quantile_cont(cc_raw, 0.5) AS mc, quantile_cont(tb_raw, 0.5) AS mt, quantile_cont(lb_raw, 0.5) AS ml FROM raw),
filled AS (
  SELECT raw.*, coalesce(cc_raw, mc) AS cc_utilization, coalesce(tb_raw, mt) AS transaction_to_balance_ratio,
         coalesce(lb_raw, ml) AS loan_to_balance_ratio,
         (cc_raw IS NULL OR tb_raw IS NULL OR lb_raw IS NULL) AS imputed
  FROM raw, med
), binned AS (
  SELECT transaction_id,
    CASE WHEN age IS NULL OR age <= 17 THEN NULL WHEN age <= 24 THEN 'Young Adult' WHEN age <= 34 THEN 'Early Career' WHEN age <= 49 THEN 'Established' WHEN age <= 64 THEN 'Pre-Retirement' ELSE 'Senior' END AS age_group,
    CASE WHEN account_balance IS NULL THEN NULL WHEN account_balance <= 1500 THEN 'Below-Minimum' WHEN account_balance <= 5000 THEN 'Mass-Market' ELSE 'Comfortable' END AS balance_bucket,
    CASE WHEN transaction_amount IS NULL THEN NULL WHEN transaction_amount <= 1000 THEN 'Everyday' WHEN transaction_amount <= 3000 THEN 'Large' ELSE 'Very Large' END AS transaction_size,
    CASE WHEN loan_amount IS NULL THEN NULL WHEN loan_amount <= 5000 THEN 'Small' WHEN loan_amount <= 20000 THEN 'Medium' WHEN loan_amount <= 35000 THEN 'Large' ELSE 'Very Large' END AS loan_size,
    CASE WHEN interest_rate IS NULL THEN NULL WHEN interest_rate <= 4 THEN 'Low' WHEN interest_rate <= 7 THEN 'Moderate' ELSE 'High' END AS rate_category,
    CASE WHEN cc_utilization IS NULL THEN NULL WHEN cc_utilization <= 0.30 THEN 'Low' WHEN cc_utilization <= 0.70 THEN 'Moderate' WHEN cc_utilization <= 1.00 THEN 'High' ELSE 'Over-Limit' END AS cc_utilization_category
  FROM filled
),
cells AS (SELECT 'age_group' AS binning, age_group AS label FROM binned
UNION ALL SELECT 'balance_bucket' AS binning, balance_bucket AS label FROM binned
UNION ALL SELECT 'transaction_size' AS binning, transaction_size AS label FROM binned
UNION ALL SELECT 'loan_size' AS binning, loan_size AS label FROM binned
UNION ALL SELECT 'rate_category' AS binning, rate_category AS label FROM binned
UNION ALL SELECT 'cc_utilization_category' AS binning, cc_utilization_category AS label FROM binned),
counts AS (SELECT binning, label, count(*) AS c FROM cells GROUP BY ALL),
grid(binning, bin_order, label) AS (VALUES ('age_group', 0, NULL), ('balance_bucket', 0, NULL), ('transaction_size', 0, NULL), ('loan_size', 0, NULL), ('rate_category', 0, NULL), ('cc_utilization_category', 0, NULL), ('age_group', 1, 'Young Adult'), ('age_group', 2, 'Early Career'), ('age_group', 3, 'Established'), ('age_group', 4, 'Pre-Retirement'), ('age_group', 5, 'Senior'), ('balance_bucket', 1, 'Below-Minimum'), ('balance_bucket', 2, 'Mass-Market'), ('balance_bucket', 3, 'Comfortable'), ('transaction_size', 1, 'Everyday'), ('transaction_size', 2, 'Large'), ('transaction_size', 3, 'Very Large'), ('loan_size', 1, 'Small'), ('loan_size', 2, 'Medium'), ('loan_size', 3, 'Large'), ('loan_size', 4, 'Very Large'), ('rate_category', 1, 'Low'), ('rate_category', 2, 'Moderate'), ('rate_category', 3, 'High'), ('cc_utilization_category', 1, 'Low'), ('cc_utilization_category', 2, 'Moderate'), ('cc_utilization_category', 3, 'High'), ('cc_utilization_category', 4, 'Over-Limit')),
n AS (SELECT count(*) AS n FROM binned)
SELECT g.binning, CAST(g.bin_order AS INTEGER) AS bin_order, g.label, coalesce(c.c, 0) AS count, coalesce(c.c, 0) / n.n AS share
FROM grid g LEFT JOIN counts c ON g.binning = c.binning AND g.label IS NOT DISTINCT FROM c.label, n
