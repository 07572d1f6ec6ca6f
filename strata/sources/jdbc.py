"""Relational sources and sinks over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a server or holds a credential.

* :func:`read_jdbc` reads a whole table in parallel: the key range is split
  into ``num_partitions`` slices, each read by its own task.  Without bounds
  from the caller, one query fetches the key's minimum and maximum.
* :func:`write_jdbc` writes in bulk (batched inserts from every task) into a
  staging table, then swaps it for the target in one database transaction,
  so a failed write leaves the previous copy intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and greatest value of ``key`` (one row fetched), or None if empty."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              key: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, split over ``num_partitions`` ranges of ``key``.

    Every row is read exactly once: the first and last ranges are open, and
    rows with a NULL key go to the first range.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        bounds = key_bounds(spark, url, table, key, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def _run_statements(spark: SparkSession, url: str, properties: dict[str, str],
                    statements: list[str]) -> None:
    """Run DDL statements in one transaction on a connection from the caller's settings."""
    jvm = spark.sparkContext._jvm
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    info = jvm.java.util.Properties()
    for k, v in properties.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> bool:
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in properties.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            if meta.getTables(None, None, name, None).next():
                return True
        return False
    finally:
        conn.close()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, column_types: str | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, in bulk, all or nothing.

    The rows go to ``<table>_staging`` first (batched inserts from every
    task); then the old table is dropped and the staging table renamed in one
    transaction.  The caller must not point ``table`` at a table ``df`` reads.
    """
    spark = df.sparkSession
    staging = f"{table}_staging"
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties)
    statements = []
    if _table_exists(spark, url, table, properties):
        statements.append(f"DROP TABLE {table}")
    statements.append(f"ALTER TABLE {staging} RENAME TO {table.rpartition('.')[2]}")
    _run_statements(spark, url, properties, statements)
