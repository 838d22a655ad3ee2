"""Parallel, atomic loads into relational tables over JDBC."""

import hashlib
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from claimhouse.storage import arrow_location, is_local_mode, create_scratch_folder

LOAD_LEDGER = "claimhouse_loads"
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "5000", "fetchsize": "5000"}
STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database configured with Spark's JDBC options: ``url``, ``user``, ``password`` and so on.

    Loads run one at a time, so ``numPartitions`` limits concurrent connections. The options are never printed.
    If ``renames_first_load`` is false, load transactions contain only inserts, even where transactional DDL is supported.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    renames_first_load: bool = True
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database in a local session, for trying the jobs without a server."""
        if not is_local_mode(spark):
            raise ValueError(
                "Executors cannot reach an embedded database; set spark.claimhouse.jdbc.url."
            )
        fs, folder = arrow_location(spark, create_scratch_folder(spark, "database"))
        fs.create_dir(folder)
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        # Disable predicate pushdown: Derby stores text in CLOB columns, which it cannot compare.
        return cls(
            spark,
            {
                "url": f"jdbc:derby:{folder}/data;create=true",
                "pushDownPredicate": "false",
            },
        )

    def append(self, df: DataFrame, table: str, load_id: str | None = None) -> bool:
        """Append ``df`` to ``table``, creating the table if needed, and return whether the load was applied.

        Tasks write to a staging table, and a single database transaction then moves the rows to the target, so an
        interrupted load adds nothing. The same transaction records ``load_id``, if given, in a ledger; a load that
        is already in the ledger is skipped. Two applications must not submit the same load concurrently.
        """
        return self.append_together({table: df}, load_id)

    def append_together(
        self, tables: Mapping[str, DataFrame], load_id: str | None = None
    ) -> bool:
        """Like :meth:`append`, but load multiple tables in a single transaction."""
        attempt_id = load_id or uuid.uuid4().hex
        with self._turn:
            try:
                pending_tables = {
                    name: df
                    for name, df in tables.items()
                    if not self._is_loaded(name, load_id)
                }
                for table, df in pending_tables.items():
                    self.stage(df, table, attempt_id)
                self._commit(pending_tables, attempt_id, load_id)
                return bool(pending_tables)
            finally:
                for staging_table in filter(
                    self.has_table,
                    [_staging_name(table, attempt_id) for table in tables],
                ):
                    with self._transaction() as connection:
                        _execute(connection, f"DROP TABLE {staging_table}")

    def stage(self, df: DataFrame, table: str, load_id: str) -> None:
        """Write the load's staging table, overwriting any previous attempt. This is the first phase of :meth:`append`.

        The row count is validated because a task lost after committing is retried and writes duplicate rows.
        """
        staging_table = _staging_name(table, load_id)
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            with self._transaction() as connection:
                if _fetch_first_row(
                    connection, f"SELECT COUNT(*) FROM {staging_table}"
                ) == [expected_count]:
                    return
        raise RuntimeError(
            f"{staging_table} did not hold the rows sent to it in any of {STAGING_ATTEMPTS} attempts."
        )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read ``table``, optionally range-partitioned on the integer column ``split_on`` for parallel reads."""
        reader = self.spark.read.format("jdbc").options(**self._options_for(table))
        if split_on:
            column = self._dialect.quoteIdentifier(split_on)
            with self._transaction() as connection:
                lower_bound, upper_bound = _fetch_first_row(
                    connection, f"SELECT MIN({column}), MAX({column}) FROM {table}"
                )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return reader.load()

    def count_and_sum(self, table: str, column: str) -> tuple[int, int]:
        """Compute the row count and an integer column's sum in the database. Both are 0 for a missing or empty table."""
        if not self.has_table(table):
            return 0, 0
        decimal_expr = f"CAST({self._dialect.quoteIdentifier(column)} AS DECIMAL(31))"
        with self._transaction() as connection:
            row_count, column_sum = _fetch_first_row(
                connection, f"SELECT COUNT(*), SUM({decimal_expr}) FROM {table}"
            )
        return int(row_count), int(column_sum or 0)

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists."""
        with self._transaction() as connection:
            return self._jdbc.JdbcUtils.tableExists(
                connection, self._java_options(table)
            )

    def _commit(
        self, tables: Mapping[str, DataFrame], attempt_id: str, load_id: str | None
    ) -> None:
        with self._transaction() as connection:
            statements = [
                self._move(df, table, attempt_id, connection.getMetaData())
                for table, df in tables.items()
            ]
            for table, statement in zip(tables, statements):
                if load_id is not None:
                    _execute(
                        connection,
                        f"INSERT INTO {LOAD_LEDGER} VALUES (?, ?)",
                        table,
                        load_id,
                    )
                _execute(connection, statement)

    def _move(
        self, df: DataFrame, table: str, attempt_id: str, metadata: JavaObject
    ) -> str:
        """Build the SQL that moves staged rows to ``table``. A first load uses a rename if DDL is transactional.

        Otherwise the table is created here, empty and outside the transaction, so that only inserts are rolled back.
        """
        staging_table = _staging_name(table, attempt_id)
        if (
            self.renames_first_load
            and not self.has_table(table)
            and self._has_transactional_ddl
        ):
            return self._dialect.renameTable(
                *[self._identifier(name, metadata) for name in (staging_table, table)]
            )
        self._write(df.limit(0), table, "ignore")
        columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self._options_for(table))

    def _is_loaded(self, table: str, load_id: str | None) -> bool:
        if load_id is None:
            return False
        ledger_exists = self.has_table(LOAD_LEDGER)
        with self._transaction() as connection:
            if not ledger_exists:
                _execute(
                    connection,
                    f"CREATE TABLE {LOAD_LEDGER} (target VARCHAR(200) NOT NULL, load_id VARCHAR(200) NOT NULL,"
                    " PRIMARY KEY (target, load_id))",
                )
            query = (
                f"SELECT COUNT(*) FROM {LOAD_LEDGER} WHERE target = ? AND load_id = ?"
            )
            return _fetch_first_row(connection, query, table, load_id)[0] > 0

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection_factory = self._dialect.createConnectionFactory(
            self._java_options(LOAD_LEDGER)
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _options_for(self, table: str) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "dbtable": table}

    def _java_options(self, table: str) -> JavaObject:
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(self._options_for(table))
        )

    def _identifier(self, table: str, metadata: JavaObject) -> JavaObject:
        """Convert an unquoted table name to a catalog identifier, using the database's identifier casing."""
        if metadata.storesUpperCaseIdentifiers():
            table = table.upper()
        elif metadata.storesLowerCaseIdentifiers():
            table = table.lower()
        schema, _, name = table.rpartition(".")
        jvm = self.spark._jvm
        namespace = self.spark.sparkContext._gateway.new_array(jvm.String, 1)
        namespace[0] = schema or metadata.getConnection().getSchema()
        return jvm.org.apache.spark.sql.connector.catalog.Identifier.of(namespace, name)

    @cached_property
    def _has_transactional_ddl(self) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData().supportsDataDefinitionAndDataManipulationTransactions()
            )

    @cached_property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    @cached_property
    def _jdbc(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _staging_name(table: str, load_id: str) -> str:
    return f"{table}_{hashlib.sha256(load_id.encode()).hexdigest()[:12]}"


def _prepare_statement(
    connection: JavaObject, sql: str, params: tuple[str, ...]
) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(params, start=1):
        statement.setString(index, value)
    return statement


def _execute(connection: JavaObject, sql: str, *params: str) -> None:
    with closing(_prepare_statement(connection, sql, params)) as statement:
        statement.execute()


def _fetch_first_row(connection: JavaObject, sql: str, *params: str) -> list:
    with closing(_prepare_statement(connection, sql, params)) as statement:
        result = statement.executeQuery()
        result.next()
        return [
            result.getObject(index + 1)
            for index in range(result.getMetaData().getColumnCount())
        ]
