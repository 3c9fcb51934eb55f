"""Publish serving tables to a relational database over JDBC.

Spark commits each partition of a JDBC write independently, so a failed load leaves a partial table
and a retried task may insert duplicates. Rows are therefore written to a staging table first,
validated by row count, and applied to the target table in a single transaction.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from serieslake.session import is_local_mode, new_scratch_path

SETTINGS_PREFIX = "spark.serieslake.jdbc."

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*", re.ASCII)
# SQLSTATE codes for "table not found" in PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42X05"}
_INSERT_BATCH_ROWS = 10_000
_MAX_LOAD_ATTEMPTS = 3


class Database:
    """JDBC client for a PostgreSQL (15 or later) or Derby database.

    ``properties`` are JDBC options such as ``user``, ``password`` and ``driver``. At most
    ``connections`` tasks connect to the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.serieslake.jdbc.url``, or None if unset.

        The other settings under that prefix are ``connections`` and the JDBC properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", 8))
        return cls(spark, url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the scratch directory, for local-mode runs."""
        db_uri = urlsplit(new_scratch_path(spark), scheme="file")
        if not is_local_mode(spark) or db_uri.scheme != "file":
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        # By default, Derby logs to the working directory and keeps a large page cache per database.
        system_properties = spark._jvm.System.getProperties()
        system_properties.putIfAbsent("derby.stream.error.file", f"{db_uri.path}.log")
        system_properties.putIfAbsent("derby.storage.pageCacheSize", "100")
        return cls(spark, f"jdbc:derby:{db_uri.path};create=true")

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        try:
            self._first_row(
                f"SELECT COUNT(*) FROM {_validate_table_name(table)} WHERE 1 = 0"
            )
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by`` if given."""
        options = {**self.properties, "fetchsize": str(_INSERT_BATCH_ROWS)}
        if self._is_derby:
            # Derby stores strings as CLOBs, which it cannot compare.
            options["pushDownPredicate"] = "false"
        if split_by and self.connections > 1:
            bounds_query = f'SELECT MIN("{split_by}"), MAX("{split_by}") FROM {_validate_table_name(table)}'
            lower, upper = self._first_row(bounds_query)
            if lower is not None:
                return self.spark.read.jdbc(
                    self.url,
                    table,
                    split_by,
                    lower,
                    upper,
                    self.connections,
                    properties=options,
                )
        return self.spark.read.jdbc(
            self.url, _validate_table_name(table), properties=options
        )

    def replace(self, rows: DataFrame, table: str, keys: Sequence[str] = ()) -> None:
        """Overwrite a table's schema and data, adding a unique index on ``keys`` if given.

        ``rows`` is evaluated twice, so pass a materialized DataFrame.
        """
        drop_statements = [f"DROP TABLE {table}"] if self.exists(table) else []
        with self._staged(rows) as staging:
            if keys:
                key_list = ", ".join(f'"{key}"' for key in keys)
                self._execute(
                    f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key_list})"
                )
            self._execute(*drop_statements, self._rename(staging, table))

    def upsert(self, rows: DataFrame, table: str, keys: Sequence[str]) -> int:
        """Insert new rows, update changed rows, and return the number of rows affected.

        ``rows`` must be unique on ``keys``, which must not be null.
        """
        if not self.exists(table):
            self.replace(rows, table, keys)
            return self._count(table)
        with self._staged(rows) as staging:
            return self._execute(
                _build_merge_statement(table, staging, rows.columns, keys)
            )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _rename(self, old_name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Load ``rows`` into a new staging table, verify its row count, and drop it on exit."""
        staging = f"staging_{uuid.uuid4().hex}"
        expected_count = rows.count()
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=_INSERT_BATCH_ROWS
        )
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                writer.jdbc(self.url, staging, "overwrite", self.properties)
                if self._count(staging) == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"could not stage exactly {expected_count} rows in the database"
                )
            yield staging
        finally:
            if self.exists(staging):
                self._execute(f"DROP TABLE {staging}")

    def _count(self, table: str) -> int:
        return self._first_row(f"SELECT COUNT(*) FROM {table}")[0]

    def _first_row(self, query: str) -> list:
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getObject(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, *commands: str) -> int:
        with self._transaction() as statement:
            return sum(statement.executeUpdate(command) for command in commands)

    @contextmanager
    def _transaction(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            # DriverManager only finds drivers from --jars or --packages once they are registered.
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _build_merge_statement(
    table: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    quoted_cols = [f'"{column}"' for column in columns]
    value_cols = [f'"{column}"' for column in columns if column not in keys]
    merge_condition = " AND ".join(f't."{key}" = s."{key}"' for key in keys)
    update_condition = " OR ".join(
        f"t.{name} <> s.{name} OR (t.{name} IS NULL) <> (s.{name} IS NULL)"
        for name in value_cols
    )
    assignments = ", ".join(f"{name} = s.{name}" for name in value_cols)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {merge_condition} "
        f"WHEN MATCHED AND ({update_condition}) THEN UPDATE SET {assignments} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_cols)}) "
        f"VALUES ({', '.join(f's.{name}' for name in quoted_cols)})"
    )
