"""txrisk: card-payment risk analytics on Spark.

Features, rule and model scoring, explanations, credit policy decisions,
an append-only decision log with analyst resolutions, reports, model
training and evaluation, and request monitoring, all as DataFrame jobs.
"""

__version__ = "0.1.0"
