"""Jobs that read the tables from a data folder and chain operators into results and phase runs."""
