"""Outlier analytics for wearable motion-sensor recordings, built on PySpark.

Every operator is a plain ``DataFrame -> DataFrame`` function: magnitudes,
exact and approximate quartiles, IQR and z-score flags, k-means and DBSCAN
noise, box-plot tables, CSV-tree ingest with quarantine, delivery de-duplication
and Structured Streaming jobs.  Jobs under :mod:`motionscope.plans` read the
Parquet tables of a data folder and return result DataFrames.
"""

__version__ = "0.1.0"
