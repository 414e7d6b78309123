"""skyband: airport traffic and fleet planning analytics on Spark.

From monthly aircraft-movement and passenger reports it bands airports by
yearly passengers, measures fleet mix and aircraft reach within each band,
computes traffic-weighted shares with forecasts, and finds runs and gaps in
service for every airport and aircraft pair.
"""

__version__ = "0.1.0"
