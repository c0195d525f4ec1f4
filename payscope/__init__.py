"""payscope: payment-fraud analytics on Spark DataFrames.

Operators are plain ``DataFrame -> DataFrame`` functions (``payscope.operators``),
table readers and writers live in ``payscope.sources``, reusable column
expressions in ``payscope.functions``, runnable jobs that read a folder of
tables in ``payscope.plans`` and Structured Streaming jobs in
``payscope.streaming``.
"""

__version__ = "0.3.0"
