"""stratus: weather-station analytics as composable Spark DataFrame jobs.

The package reads station, temperature and precipitation tables, and
offers climate summaries, spell detection, station geometry, raw-line
ingestion, incremental loads and Gaussian-kernel temperature forecasts.
Every job is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
