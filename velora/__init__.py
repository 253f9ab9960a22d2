"""velora: a medallion pipeline for car-sales events on Apache Spark.

Raw sale events land as JSON files (Bronze), are validated and deduplicated
per vehicle into a cleaned-sales table (Silver), and are summed per model
(Gold), which is published to a serving database and feeds a dashboard's
figures. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
