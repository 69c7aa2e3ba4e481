"""Customer and sales analytics on Apache Spark.

Every report and job takes a ``SparkSession`` and a source, which is either a directory of Parquet tables or a
``SalesData`` instance. They are defined in ``plans``, ``streaming`` and ``models`` and built from ``operators``.
"""

from tillbook.session import build_session
from tillbook.sources.dataset import SalesData

__all__ = ["SalesData", "build_session"]
