"""CSV export and re-import of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import work_path
from dealscope.sources.csv_io import read_csv_by_name, write_csv
from dealscope.sources.tables import read_table


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder and read it back by header name with its types."""
    write_csv(df, path)
    return read_csv_by_name(df.sparkSession, path, df.schema)


def csv_roundtrip_opportunity(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Opportunities exported as a headed CSV and read back by column name with declared types."""
    opportunity = read_table(spark, base, "opportunity")
    # Write the columns in another order than the schema, so matching by name is exercised.
    shuffled = opportunity.select(*reversed(opportunity.columns))
    path = (output or work_path(spark, "csv")).rstrip("/") + "/opportunity.csv"
    write_csv(shuffled, path)
    return read_csv_by_name(spark, path, opportunity.schema)


# The round trip returns the table unchanged.
CSV_ROUNDTRIP_OPPORTUNITY_SQL = "SELECT * FROM opportunity"
