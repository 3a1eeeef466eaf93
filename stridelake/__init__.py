"""A Spark warehouse for endurance-race results, from landed CSV files to marts and reports."""
