"""playlens: listening analytics on Spark.

Cleans play logs, builds per-listener features and the listener-by-artist
interaction matrix, segments listeners with k-means, spectral co-clustering
and quantile rules, scores and compares those segmentations, and produces
peer-based track recommendations for every account in one job.

Everything is expressed as DataFrame plans; the driver only ever holds
bounded model state (cluster centres, scaler statistics, small matrices).
"""

__all__ = ["jobs"]
