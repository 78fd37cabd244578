"""Credit-market regime detection on Spark.

Loads daily spread series for many entities, cleans and aligns them, derives
rolling features, fits and decodes Gaussian hidden Markov models per entity and
reports regime changes, with data-quality checks and table-reshaping operators.
Every operator is a DataFrame-to-DataFrame function; ``tidewater.plans`` holds the
jobs that read stored tables and run them.
"""
