"""ledgerlens: knowledge discovery on large banking record tables, written as Spark jobs.

Profiling and validation, feature engineering, segmentation, association
rules and robust anomaly detection, each a DataFrame operator, plus the phase
jobs that chain them and the report tables built from their outputs.
"""

__version__ = "0.1.0"
