"""Register tables as views and run ad hoc SQL queries against them."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from playledger.sources.tables import StoredTable


class InvalidQueryError(ValueError):
    """Raised when a statement is not a valid, read-only query."""


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view. Nothing is computed or stored."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _select_all_sql(table: StoredTable) -> str:
    if table.partition_by and not table.partitions:
        # An empty partitioned table has no data files to infer the schema from.
        columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in table.read().schema
        )
        return f"SELECT {', '.join(columns)} WHERE false"
    return f"SELECT * FROM parquet.{_quote_identifier(table.path)}"


def register_tables(
    spark: SparkSession,
    stored_tables: Mapping[str, StoredTable],
    database: str | None = None,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Register stored Parquet tables as views and return a DataFrame for each view.

    If ``database`` is given, it is created if needed and holds the views. Otherwise the views are temporary
    and their names start with ``prefix``. Both kinds list the table's files again on every query.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    tables = {}
    for name, table in stored_tables.items():
        view_name = (
            f"{_quote_identifier(database)}.{_quote_identifier(name)}"
            if database
            else _quote_identifier(prefix + name)
        )
        view_type = "VIEW" if database else "TEMPORARY VIEW"
        spark.sql(
            f"CREATE OR REPLACE {view_type} {view_name} AS {_select_all_sql(table)}"
        )
        tables[name] = spark.table(view_name)
    return tables


def run_read_only(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single read-only query, or raise ``InvalidQueryError`` with the reason.

    ``spark.sql`` executes commands eagerly, so the statement is first validated with ``DESCRIBE QUERY``,
    whose grammar rejects writes. This prevents accidental writes but is not a sandbox: a query
    can still read anything the session has access to.
    """
    query = statement.strip().rstrip(";")
    try:
        spark.sql(f"DESCRIBE QUERY (\n{query}\n)")
        return spark.sql(query)
    except ParseException as error:
        raise InvalidQueryError(
            f"not a single read-only query: {str(error).strip()}"
        ) from error
    except AnalysisException as error:
        raise InvalidQueryError(error.getMessage()) from error
