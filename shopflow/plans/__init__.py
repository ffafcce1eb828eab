"""Whole jobs over the input tables.  Each public job takes ``(spark, root)``,
where ``root`` is the folder holding the ``<table>.parquet`` inputs, and
returns its result DataFrame."""
