-- Reference result of the iqr_flags query (DuckDB dialect).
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
),
q AS (SELECT quantile_cont(cc_utilization, 0.25) AS a1, quantile_cont(cc_utilization, 0.75) AS a3,
             quantile_cont(transaction_to_balance_ratio, 0.25) AS b1, quantile_cont(transaction_to_balance_ratio, 0.75) AS b3,
             quantile_cont(loan_to_balance_ratio, 0.25) AS c1, quantile_cont(loan_to_balance_ratio, 0.75) AS c3 FROM filled),
o AS (SELECT transaction_id,
  (cc_utilization < a1 - 1.5 * (a3 - a1) OR cc_utilization > a3 + 1.5 * (a3 - a1)) AS out_cc_utilization,
  (transaction_to_balance_ratio < b1 - 1.5 * (b3 - b1) OR transaction_to_balance_ratio > b3 + 1.5 * (b3 - b1)) AS out_transaction_to_balance_ratio,
  (loan_to_balance_ratio < c1 - 1.5 * (c3 - c1) OR loan_to_balance_ratio > c3 + 1.5 * (c3 - c1)) AS out_loan_to_balance_ratio
  FROM filled, q)
SELECT *, (out_cc_utilization OR out_transaction_to_balance_ratio OR out_loan_to_balance_ratio) AS flag_iqr FROM o
