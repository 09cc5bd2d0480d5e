"""Reading tables of the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.model import SCHEMAS


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
                        upper_bound: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read one table over JDBC split into ``num_partitions`` ranges of ``partition_column``.

    Each range is a separate query run by one task, so the read is parallel;
    filters and column selections on the result are pushed into those
    queries. Known ledger tables are cast to their declared schema.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=properties or {})
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
