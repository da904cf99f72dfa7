"""Read and write relational tables over JDBC. Uses standard SQL with a few workarounds for Apache Derby."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_local_time, to_instant
from tillhouse.operators.conform import match_columns
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.newest import find_duplicate_keys
from tillhouse.schema import TIMESTAMP, Field, Table
from tillhouse.session import is_local_mode

# Prefix of the session configs for the database: url, connections, user, password and other JDBC options.
SETTINGS_PREFIX = "spark.tillhouse.jdbc."

_DEFAULT_CONNECTIONS = 8
_MAX_STAGING_ATTEMPTS = 3
# SQLSTATE codes for "table not found" in Derby, PostgreSQL and MySQL, and the class for constraint violations.
_TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42P01", "42S02")
_CONSTRAINT_VIOLATION_SQLSTATE_CLASS = "23"
_DERBY_MAX_VARCHAR_LENGTH = 32672


def _get_sql_state(error: Py4JJavaError) -> str:
    with suppress(Py4JError):
        return error.java_exception.getSQLState() or ""
    return ""


def _build_insert_select(table: Table, source: str, exprs: Mapping[str, str]) -> str:
    return f"INSERT INTO {table.name} ({', '.join(exprs)}) SELECT {', '.join(exprs.values())} FROM {source} s"


class Database:
    """A database client configured with a JDBC URL and Spark JDBC options, such as user, password or batchsize.

    `connections` limits how many tasks connect concurrently. The driver jar must be on the application's classpath.

    Rows are written to a staging table in parallel, then copied to the target in a single transaction. This keeps
    writes atomic regardless of task retries and lets the database compare keys using its own index.

    JDBC transfers timestamps as instants in the JVM time zone, so they are converted to preserve their local time.
    A timestamp that falls in a daylight saving gap of that zone fails the write. UTC has no such gaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = _DEFAULT_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self._options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(options or {}),
            "preferTimestampNTZ": "false",
        }
        self._zone = spark._jvm.java.time.ZoneId.systemDefault().getId()
        self._is_derby = url.startswith("jdbc:derby:")

    def create_table(
        self,
        table: Table,
        column_order: Sequence[str] | None = None,
        *,
        linked: bool = False,
    ) -> None:
        """Create the table with its primary key, NOT NULL constraints and defaults, if it does not exist.

        If `linked`, also add unique constraints and foreign keys with ON DELETE CASCADE. Create parent tables first.
        """
        with self._statement() as statement:
            if not self._exists(statement, table):
                statement.execute(
                    self._definition(
                        table, column_order or table.columns, linked=linked
                    )
                )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert by column name; the database fills omitted columns with their defaults.

        Raises `ConstraintError` and writes nothing if a key is duplicated or already exists.
        """
        with self._staged(table, df) as (source, exprs):
            self._apply(_build_insert_select(table, source, exprs))

    def merge(
        self,
        table: Table,
        df: DataFrame,
        *,
        if_later: str | None = None,
        replace_all: bool = False,
    ) -> None:
        """Insert rows with new keys and optionally update existing rows (upsert). Idempotent.

        An existing row is updated with the supplied columns only if `replace_all` is set or the incoming row has a
        greater value in the `if_later` column.
        """
        with self._staged(table, df) as (source, exprs):
            key_match = f"t.{table.key} = s.{table.key}"
            if self._pads(table):
                key_match += f" AND LENGTH(t.{table.key}) = LENGTH(s.{table.key})"
            # Derby's MERGE fails if the load time column has a default, so use an UPDATE followed by an INSERT.
            defaults = {
                field.name: "CURRENT_TIMESTAMP"
                for field in table.fields
                if field.defaults_to_load_time
            }
            lookups = {
                name: f"(SELECT {expr} FROM {source} s WHERE {key_match})"
                for name, expr in exprs.items()
            }
            set_sql = ", ".join(
                f"{name} = {expr}"
                for name, expr in (defaults | lookups).items()
                if name != table.key
            )
            newer_filter = f" AND s.{if_later} > t.{if_later}" if if_later else ""
            needs_update = (
                f"EXISTS (SELECT 1 FROM {source} s WHERE {key_match}{newer_filter})"
            )
            update_sql = f"UPDATE {table.name} t SET {set_sql} WHERE {needs_update}"
            not_matched = f"NOT EXISTS (SELECT 1 FROM {table.name} t WHERE {key_match})"
            insert_sql = (
                f"{_build_insert_select(table, source, exprs)} WHERE {not_matched}"
            )
            self._apply(*[update_sql] * bool(if_later or replace_all), insert_sql)

    def scan(self, table: Table) -> DataFrame:
        """Read the table in parallel, using key ranges with balanced row counts regardless of key distribution."""
        key, bounds = table.key, self._cut_points(table)
        ranges = [
            f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
        ]
        predicates = (
            [f"{key} < {bounds[0]}", *ranges, f"{key} >= {bounds[-1]}"]
            if bounds
            else ["1 = 1"]
        )
        return self._read(table, predicates)

    def no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame as a placeholder for a missing date. Only the table's schema is fetched."""
        return self._read(table, ["1 = 0"]).limit(0)

    @contextmanager
    def _staged(
        self, table: Table, df: DataFrame
    ) -> Iterator[tuple[str, dict[str, str]]]:
        """Write `df` to a temporary staging table and yield its name and column expressions, using the alias `s`.

        If an executor is lost just after committing, the retried task hits duplicate keys, so staging starts over.
        """
        df = match_columns(df, table)
        if duplicate := find_duplicate_keys(df, [table.key]).first():
            raise ConstraintError(
                f"{table.name} cannot take the {table.key} {duplicate[0]!r} a second time"
            )
        fields = tuple(
            replace(field, defaults_to_load_time=False)
            for field in table.fields
            if field.name in df.columns
        )
        for attempts_left in reversed(range(_MAX_STAGING_ATTEMPTS)):
            staging_table = Table(f"staged_{uuid4().hex[:20]}", fields)
            self._apply(
                self._definition(staging_table, staging_table.columns, for_spark=True)
            )
            try:
                try:
                    self._insert(staging_table, df)
                except (Py4JJavaError, PySparkException):
                    if attempts_left:
                        continue
                    raise
                yield staging_table.name, {
                    field.name: self._staged_value(field) for field in fields
                }
                return
            finally:
                self._apply(f"DROP TABLE {staging_table.name}")

    def _staged_value(self, field: Field) -> str:
        if self._column_type(field, for_spark=True) == self._column_type(field):
            return f"s.{field.name}"
        return f"CAST(s.{field.name} AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))"

    def _apply(self, *sql_statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.execute(sql)
                connection.commit()
            except Py4JJavaError as error:
                if not connection.isClosed():
                    connection.rollback()
                if _get_sql_state(error).startswith(
                    _CONSTRAINT_VIOLATION_SQLSTATE_CLASS
                ):
                    raise ConstraintError(error.java_exception.getMessage()) from error
                raise

    def _insert(self, table: Table, df: DataFrame) -> None:
        # Disjoint key ranges avoid index page contention between connections.
        sorted_df = df.repartitionByRange(
            self.connections, table.key
        ).sortWithinPartitions(table.key)
        instant_cols = {
            name: self._instant(F.col(name))
            for name, dtype in df.dtypes
            if dtype == TIMESTAMP
        }
        sorted_df.withColumns(instant_cols).write.jdbc(
            self.url, table.name, "append", self._options
        )

    def _instant(self, ts: Column) -> Column:
        instant = to_instant(ts, self._zone)
        error_msg = F.concat(
            ts.cast("string"),
            F.lit(f" does not exist in {self._zone}; run the JVM in UTC"),
        )
        return F.when(
            to_local_time(instant, self._zone).eqNullSafe(ts), instant
        ).otherwise(F.raise_error(error_msg))

    def _read(self, table: Table, predicates: list[str]) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self._options
        )

        def convert_column(field: Field) -> Column:
            column = F.col(field.name)
            return (
                to_local_time(column, self._zone)
                if field.type == TIMESTAMP
                else column.cast(field.type)
            )

        return df.select(
            *[convert_column(field).alias(field.name) for field in table.fields]
        )

    def _cut_points(self, table: Table) -> list[str]:
        """Return evenly spaced partition boundaries as SQL literals, using one pass over the primary key index."""
        key, bounds = table.key, []
        with self._statement() as statement:
            stride = (
                int(self._value(statement, f"SELECT COUNT(*) FROM {table.name}"))
                // self.connections
            )
            while stride and len(bounds) < self.connections - 1:
                where_clause = f"WHERE {key} >= {bounds[-1]}" if bounds else ""
                offset_clause = (
                    f"ORDER BY {key} OFFSET {stride} ROWS FETCH FIRST 1 ROW ONLY"
                )
                value = self._value(
                    statement,
                    f"SELECT {key} FROM {table.name} {where_clause} {offset_clause}",
                )
                if value is None:
                    break
                bounds.append(
                    "'" + value.replace("'", "''") + "'"
                    if table.fields[0].type == "string"
                    else value
                )
        return bounds

    def _pads(self, table: Table) -> bool:
        """Return whether key comparisons ignore trailing spaces. Derby treats 'a' and 'a ' as the same key."""
        return self._is_derby and table.fields[0].type == "string"

    def _definition(
        self,
        table: Table,
        cols: Sequence[str],
        *,
        linked: bool = False,
        for_spark: bool = False,
    ) -> str:
        fields_by_name = {field.name: field for field in table.fields}
        key = table.key
        clauses = []
        for field in (fields_by_name[name] for name in cols):
            default = (
                " DEFAULT CURRENT_TIMESTAMP" if field.defaults_to_load_time else ""
            )
            clauses.append(
                f"{field.name} {self._column_type(field, for_spark)}{default}{' NOT NULL' if field.required else ''}"
            )
        if linked:
            # Derby does not support ON UPDATE CASCADE.
            cascades = (
                "ON DELETE CASCADE"
                if self._is_derby
                else "ON DELETE CASCADE ON UPDATE CASCADE"
            )
            clauses += [
                f"UNIQUE ({field.name})" for field in table.fields if field.unique
            ]
            clauses += [
                f"FOREIGN KEY ({field.name}) REFERENCES {field.parent.name} {cascades}"
                for field in table.foreign_keys
            ]
        elif self._pads(table):
            clauses.append(
                f"key_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH({key}))"
            )
            key += ", key_length"
        return f"CREATE TABLE {table.name} ({', '.join(clauses)}, PRIMARY KEY ({key}))"

    def _column_type(self, field: Field, for_spark: bool = False) -> str:
        if field.type != "string":
            return "TIMESTAMP" if field.type == TIMESTAMP else field.type.upper()
        if not self._is_derby:
            return f"VARCHAR({field.max_length})" if field.max_length else "TEXT"
        # Spark sends null strings to Derby as CLOBs, which a VARCHAR column rejects.
        if for_spark and not field.required:
            return "CLOB"
        # Derby measures length in UTF-16 code units, and a character can take up to two.
        return f"VARCHAR({2 * field.max_length if field.max_length else _DERBY_MAX_VARCHAR_LENGTH})"

    @staticmethod
    def _exists(statement, table: Table) -> bool:
        try:
            statement.execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sql_state(error) in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    @staticmethod
    def _value(statement, query: str) -> str | None:
        result = statement.executeQuery(query)
        return result.getString(1) if result.next() else None

    @contextmanager
    def _statement(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the session's `spark.tillhouse.jdbc.*` settings.

    If no URL is set in local mode, create an empty in-memory Derby database and drop it on exit. It is
    visible only to this process, so it cannot be used on a cluster.
    """
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    connections = int(options.pop("connections", _DEFAULT_CONNECTIONS))
    if url := options.pop("url", None):
        yield Database(spark, url, options, connections)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{uuid4().hex}"
    # Otherwise Derby leaves a log file in the working directory.
    jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=connections)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
