"""shopflow: user-behaviour analytics on Spark.

Batch and Structured Streaming jobs for shop sessions, page flows, regional
rankings, web-log reporting, windowed hot lists, click-fraud and login alerts,
order timeouts and payment reconciliation, plus the I/O and
machine-learning operators they rely on.  Every operator takes and returns
DataFrames; the work runs on Spark executors, never on the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "ml"]
