"""velolog: exercise-bike telemetry analytics on Apache Spark.

Raw device log lines become rides, rider profiles, heart-rate alerts, live bike
state and report figures, all expressed as DataFrame plans (batch) or
Structured Streaming queries (live).
"""

__version__ = "0.1.0"
