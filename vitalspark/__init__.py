"""vitalspark: Spark jobs for perioperative vital-sign time series.

Raw monitor readings are landed on a one-second grid (bronze), cleaned and
flagged (silver), loaded with case metadata into governed gold tables, queried,
and screened by clinical rules, z-scores, an isolation forest and an
autoencoder. Every operator is a DataFrame transformation over all cases.
"""

__version__ = "0.1.0"
