"""Export to a relational database over JDBC."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripwake.sources.tables import create_empty_df
from tripwake.storage.table import Step

_STEPS_TABLE = "tripwake_steps"


def build_merge_statements(
    table: str, staging_table: str, columns: list[str]
) -> list[str]:
    """Build standard SQL that inserts or updates staged rows according to their `action` column."""
    quoted_cols = [f'"{name}"' for name in columns]
    column_list = ", ".join(quoted_cols)
    insert_source = (
        f"""SELECT {column_list} FROM {staging_table} WHERE "action" = 'insert'"""
    )
    statements = [f"INSERT INTO {table} ({column_list}) {insert_source}"]
    if table == "trip":
        join_condition = 's."trip_id" = trip."trip_id"'
        update_source = f"""FROM {staging_table} s WHERE s."action" = 'update' AND {join_condition}"""
        assignments = (
            f"{name} = (SELECT s.{name} {update_source})"
            for name in quoted_cols
            if name != '"trip_id"'
        )
        statements.append(
            f"UPDATE trip SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 {update_source})"
        )
    return statements


@dataclass(frozen=True)
class JdbcTarget:
    """A target database containing the three export tables, with codes stored in text columns.

    Executors write to a staging table in parallel. A single transaction then merges the rows and
    records the step in `tripwake_steps`, which makes each step idempotent.
    """

    url: str
    properties: dict[str, str]

    def send(self, table_name: str, df: DataFrame, step: Step) -> None:
        spark = df.sparkSession
        staging_table = f"tripwake_staged_{table_name}"
        self._write(create_empty_df(spark, "step string"), _STEPS_TABLE, "append")
        if not self._read(spark, _STEPS_TABLE).where(f"step = '{step}'").isEmpty():
            return
        self._write(df, staging_table, "overwrite")
        if self._read(spark, staging_table).count() != df.count():
            raise RuntimeError(
                f"a retried task wrote to {staging_table} twice; run the export again"
            )
        columns = [name for name in df.columns if name != "action"]
        statements = build_merge_statements(table_name, staging_table, columns)
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in (
                    *statements,
                    f"INSERT INTO {_STEPS_TABLE} VALUES ('{step}')",
                ):
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, self.properties)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)

    def _connect(self, spark: SparkSession) -> Any:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.properties)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
