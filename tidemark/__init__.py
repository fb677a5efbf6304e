"""tidemark: sales and customer analytics on Apache Spark.

A library of DataFrame -> DataFrame operators for RFM segmentation, cohort
retention and lifetime value, growth reports, a multi-grain sales mart,
incremental staging with keyed upserts, data-quality checks, basket analysis
and the cleansing and loading of landed REST API responses.

Every operator is a plain function over ``pyspark.sql.DataFrame`` objects; the
physical plan is left to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
