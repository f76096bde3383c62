"""slotcast: spatio-temporal demand forecasting as Spark DataFrame jobs.

Observations are readings of a target (``demand`` in [0, 1]) per map cell (a 6-character
geohash) and 15-minute slot of the day. The package turns them into validated panels,
reference-day lookups, history windows, early-window profiles, target encodings, folds,
boosted-tree forecasts, blends and tail corrections. Every operator takes and returns
DataFrames, so Catalyst plans the work and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
