"""barflow: market time-series analytics and predictive modelling on Spark.

Every operator is a pure ``DataFrame -> DataFrame`` function over many series at
once; reports are DataFrames; models are trained on partitioned data with only
weights and small summaries on the Spark driver.
"""

__version__ = "0.1.0"
