-- Reference result of the behaviour_ratios query (DuckDB dialect).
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
)
SELECT transaction_id, cc_utilization, transaction_to_balance_ratio, loan_to_balance_ratio, imputed FROM filled
