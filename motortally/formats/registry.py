"""Register the library's data sources with a Spark session."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

from motortally.formats.drop_folder import DropFolderFormat
from motortally.formats.sparse import SparseParquetFormat
from motortally.formats.xlsx import XlsxFormat

# Kept in the session conf so a streaming query's cloned session inherits it with the data sources.
_REGISTERED_CONF_KEY = "motortally.formats.registered"
_registration_lock = Lock()


def register_formats(spark: SparkSession) -> SparkSession:
    """Register the data sources and enable filter pushdown. Idempotent and cheap to call again."""
    # Spark resolves data sources through the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    with _registration_lock:
        if not spark.conf.get(_REGISTERED_CONF_KEY, None):
            spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
            for source in (DropFolderFormat, SparseParquetFormat, XlsxFormat):
                spark.dataSource.register(source)
            spark.conf.set(_REGISTERED_CONF_KEY, "true")
    return spark
