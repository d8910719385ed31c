"""crossbar: moving-average crossover signals over price bars on Apache Spark.

Operators (``crossbar.operators``) are DataFrame-to-DataFrame functions taking
key, order and value columns; jobs (``crossbar.plans``) apply them to the bar
tables; ``crossbar.streaming`` runs the same signals on Structured Streaming.
"""

__version__ = "0.1.0"
