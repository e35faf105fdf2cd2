"""waterline: water-quality monitoring jobs on Apache Spark.

The package loads sample, site and method tables, decodes the message
stream that carries new samples, enriches samples with their site and
laboratory methods, and computes hourly chemistry metrics with the same
DataFrame functions in batch and on a watermarked stream.  It also
reprocesses time ranges of the raw archive into named versions and
profiles the tables (missing values, yearly trends, histograms,
correlations, box statistics).

Every function builds a DataFrame plan; nothing is collected to the
Spark driver except small metadata such as column names.
"""

__version__ = "0.1.0"
