"""DataFrame-to-DataFrame operators: profiling, validation, features, rules, clustering and anomalies."""
