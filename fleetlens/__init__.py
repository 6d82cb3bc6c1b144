"""fleetlens: a PySpark library that takes a vehicle fleet's raw activity tables
(cars, rides, repairs, riders) through profiling, feature roll-ups, model
tuning and training, batch and streaming scoring, and quality gates.

Every step is a DataFrame transformation or a Spark ML stage, so the same code
runs on a laptop and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "model", "plans", "streaming"]
