"""A small yearly table whose expected results can be calculated by hand."""

from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import make_df


def build_worked_example_df(spark: SparkSession) -> DataFrame:
    return make_df(
        spark,
        "Maker STRING, vehicle_type STRING, year INT,"
        "JAN STRING, Feb STRING, APR STRING, DEC STRING",
        [
            ("ALPHA", "2W", 2022, "100", "0", "32", "50"),
            ("ALPHA", "2W", 2023, "150", "10", "3", None),
            ("BETA", "4W", 2021, "40", "40", "20", "10"),
            ("BETA", "4W", 2023, "80", "x", "-5", "10"),
            (None, "2W", 2023, "9", "9", "9", "9"),
            ("GAMMA", "3W", None, "7", "7", "7", "7"),
        ],
    )
