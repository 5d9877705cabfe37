"""Sinks: plain and keyed tables, delimited files, message topics, hash
stores, document indexes and JDBC tables.

A keyed table spreads its rows over parts by the hash of their key.  An upsert
writes new files for the parts that hold one of its keys, and then one small
file that names the current files of every part.  That file appears whole, so
readers see the table before or after an upsert and never between, and files
once written are never changed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = "_COMMITTED_"
_PART = "__part"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line file that appears whole: written aside, then renamed
    to its name.  If the file already exists (a replay of the same step) it
    is left as it is."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return
    tmp = spark._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, p)


def _markers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the commit markers ``_COMMITTED_<prefix><n>`` in ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    head = _MARK + prefix
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(head) and name[len(head):].isdigit():
            out.append(int(name[len(head):]))
    return sorted(out)


def _commit(spark: SparkSession, path: str, prefix: str, n: int) -> None:
    """Mark ``<prefix><n>`` as complete (an empty marker file: created once,
    never rewritten)."""
    fs, p = _fs(spark, f"{path}/{_MARK}{prefix}{n}")
    fs.create(p, True).close()


def _anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; null keys compare
    equal (a null group is a key like any other)."""
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = [left[k].eqNullSafe(r[f"__k_{k}"]) for k in keys]
    return left.join(r, cond, "left_anti")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a plain Parquet table."""
    df.write.mode(mode).parquet(path)


@dataclass
class KeyedTable:
    """A version of a keyed table: which version wrote each part, how many parts keys are
    spread over, and the last micro-batch applied, if it is fed by a stream."""

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    spread: int = 0
    batch: int = -1

    def files(self, path: str, parts: Iterable[str]) -> list[str]:
        return [f"{path}/v{self.parts[p]:08d}/{_PART}={p}" for p in parts]


def keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """The newest version of the keyed table at ``path`` (version 0 if there is none)."""
    done = _markers(spark, path, "v")
    return KeyedTable(**json.loads(_read_text(spark, f"{path}/{_MARK}v{done[-1]}"))) if done else KeyedTable()


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Current content of a keyed table."""
    table = keyed_table(spark, path)
    if not table.version:
        raise FileNotFoundError(f"no keyed table at {path}")
    return spark.read.parquet(*table.files(path, table.parts))


def upsert_table(df: DataFrame, path: str, keys: Sequence[str], *, spread: int = 8, batch: int | None = None,
                 merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Insert or replace rows of the keyed table at ``path`` by ``keys`` (null is a key).

    ``df`` holds all rows of each of its keys (one row, as a rule).  Only parts that hold one of its keys are
    rewritten; a new table gets ``spread`` of them, more for a larger table.  ``merge``
    combines the old rows and the update where replacing is not enough (both may hold any
    keys of the part); then give the micro-batch's number as ``batch``: a replayed batch
    changes nothing.  Returns the new content.
    """
    spark, keys, table = df.sparkSession, list(keys), keyed_table(df.sparkSession, path)
    if batch is not None and batch <= table.batch:
        return read_keyed_table(spark, path)
    new = KeyedTable(table.version + 1, dict(table.parts), table.spread or spread, table.batch if batch is None else batch)
    target = f"{path}/v{new.version:08d}"
    part = F.pmod(F.xxhash64(*keys), F.lit(new.spread)).cast("int")
    if table.version:
        # Stage the update once: it is read for its parts, its keys and its rows.
        staged = f"{path}/_staging/v{new.version:08d}"
        df.write.mode("overwrite").parquet(staged)
        df = spark.read.parquet(staged)
        touched = [str(r[0]) for r in df.select(part).distinct().collect()]
        old = table.files(path, [p for p in touched if p in table.parts])
        if old:
            rows = spark.read.parquet(*old)
            df = merge(rows, df) if merge else _anti_join(rows, df, keys).unionByName(df)
    (df.withColumn(_PART, part).repartition(_PART).write.mode("overwrite").partitionBy(_PART).parquet(target))
    fs, folder = _fs(spark, target)
    written = [st.getPath().getName() for st in fs.listStatus(folder)]
    new.parts |= {name.split("=")[1]: new.version for name in written if name.startswith(f"{_PART}=")}
    if not new.parts:  # a table without rows still has columns
        df.limit(0).write.parquet(f"{target}/{_PART}=none")
        new.parts["none"] = new.version
    _write_text(spark, f"{path}/{_MARK}v{new.version}", json.dumps(asdict(new)))
    return spark.read.parquet(*new.files(path, new.parts))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Content of an append-only ledger: the union of its committed parts."""
    parts = _markers(spark, path, "part-")
    if not parts:
        raise FileNotFoundError(f"no ledger at {path}")
    return spark.read.parquet(*[f"{path}/part-{n:08d}" for n in parts])


def merge_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge into an append-only ledger: the rows of ``df`` whose
    key the ledger lacks are written as one new part, then the part list is
    updated atomically.  A rerun on the same or extended input writes only
    unseen keys (never rewriting what is there).  ``df`` must hold one row
    per key.  Returns the ledger content."""
    spark = df.sparkSession
    keys = list(keys)
    parts = _markers(spark, path, "part-")
    fresh = df if not parts else _anti_join(df, read_ledger(spark, path).select(*keys), keys)
    number = (parts[-1] if parts else 0) + 1
    fresh.write.mode("overwrite").parquet(f"{path}/part-{number:08d}")
    _commit(spark, path, "part-", number)
    return read_ledger(spark, path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Headerless delimited text files, no quoting of values."""
    (df.write.mode(mode).option("sep", sep).option("header", "false")
     .option("quote", "\u0000").option("escape", "\u0000").csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|", streaming: bool = False) -> DataFrame:
    """Headerless delimited table with an explicit schema (no inference)."""
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path))


def to_messages(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows as keyless (or keyed) JSON messages: a ``value`` column."""
    out = [F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value")]
    if key:
        out.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*out)


def write_topic(messages: DataFrame, target: str, servers: str | None = None) -> None:
    """Publish ``value`` (and optional ``key``) messages.

    With ``servers`` the messages go to the Kafka topic ``target``; otherwise
    ``target`` is a folder that stands in for the topic (one file set per
    publish, append only).
    """
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", target).save())
    else:
        messages.write.mode("append").parquet(target)


def read_topic(spark: SparkSession, source: str, servers: str | None = None, streaming: bool = False,
               starting: str = "latest", schema: str | None = None) -> DataFrame:
    """Read a topic's messages (``value`` as text) from Kafka or a folder;
    with ``schema`` the JSON values are decoded into typed columns (null
    when malformed)."""
    raw = _read_topic_raw(spark, source, servers, streaming, starting)
    if schema is None:
        return raw
    return raw.select("*", F.from_json(F.col("value"), schema).alias("record")).select("*", "record.*").drop("record")


def _read_topic_raw(spark: SparkSession, source: str, servers: str | None, streaming: bool,
                    starting: str) -> DataFrame:
    if servers:
        reader = spark.readStream if streaming else spark.read
        raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", source).option("startingOffsets", starting).load())
        return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "partition", "offset", "timestamp")
    if streaming:
        return spark.readStream.schema("value string").parquet(source)
    return spark.read.parquet(source)


class HashStore:
    """Client of a keyed hash store (``HSET name field value``).

    Implementations must make ``hset_many`` safe to repeat: the same field and
    value written twice leave one entry (last write wins).
    """

    def hset_many(self, name: str, entries: Iterable[tuple[str, str]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class RedisHashStore(HashStore):
    """``HashStore`` on a Redis server (needs the ``redis`` package on the
    executors): one pipelined ``HSET`` per batch of entries."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0):
        try:
            import redis
        except ImportError as e:
            raise RuntimeError("the redis package is not installed") from e
        self.client = redis.Redis(host=host, port=port, db=db)

    def hset_many(self, name: str, entries: Iterable[tuple[str, str]]) -> None:
        pipe = self.client.pipeline(transaction=False)
        for k, v in entries:
            pipe.hset(name, k, v)
        pipe.execute()

    def close(self) -> None:
        self.client.close()


def write_hash(df: DataFrame, name: str, field: str, value: str,
               client_factory: Callable[[], HashStore], batch: int = 1000) -> None:
    """Write ``(field, value)`` pairs to the hash ``name``, one pipelined
    client per partition."""

    def _send(rows):
        client = client_factory()
        try:
            buf = []
            for r in rows:
                buf.append((r[field], r[value]))
                if len(buf) >= batch:
                    client.hset_many(name, buf)
                    buf = []
            if buf:
                client.hset_many(name, buf)
        finally:
            client.close()

    df.select(field, value).foreachPartition(_send)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Append rows to a database table over JDBC (batched inserts per task)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict | None = None) -> None:
    """Upsert rows into a keyed database table: write a staging table, then one
    ``MERGE`` on the database (idempotent under replay)."""
    spark = df.sparkSession
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    ins = ", ".join(cols)
    vals = ", ".join(f"s.{c}" for c in cols)
    sql = (f"MERGE INTO {table} t USING {staging} s ON {on} "
           f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({ins}) VALUES ({vals})")
    props = spark._jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def write_documents(df: DataFrame, path: str, doc_id: str, order: str) -> DataFrame:
    """Index one document per ``doc_id``: the row with the largest ``order``
    replaces earlier ones (upsert by id).  Returns the index content."""
    latest = df.groupBy(doc_id).agg(F.max_by(F.struct(*[c for c in df.columns if c != doc_id]), order).alias("__d"))
    return upsert_table(latest.select(doc_id, "__d.*"), path, [doc_id])


def stream_etl(source: DataFrame, predicate, sink: str, checkpoint: str, columns: Sequence[str] | None = None):
    """Continuously copy the rows of a stream meeting ``predicate`` to a sink
    folder as JSON messages (exactly-once file sink); returns the query."""
    kept = source.where(predicate)
    out = to_messages(kept, list(columns or kept.columns))
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
