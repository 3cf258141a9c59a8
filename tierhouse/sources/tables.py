"""A versioned table store on the Spark catalog.

Each layer (bronze, silver, gold) is a catalog database under one root
folder. A table is published as a view over its latest *version* (a Parquet
table written in full): writing a new version never touches the one being
read, so a failed rebuild leaves the previous contents readable and
unchanged, and readers switch atomically when the view is repointed.
The version before the current one stays, for queries that still read it. Older
ones made in the same run are dropped; nothing made by an earlier run, and no path
given by a caller, is ever deleted.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
#: Hash buckets of a state table unless its creator asks for more. A merge rewrites whole
#: buckets, so a table of many terabytes wants thousands.
BUCKETS = 64
#: Pieces of a merged table that a read takes together before the newest are written as one.
PIECES = 8


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, name: str = "warehouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._current: dict[tuple[str, str], str] = {}
        self._made: set[str] = set()
        self._versions: dict[tuple[str, str], list[str]] = {}
        self._releases: set[tuple[str, str, int]] = set()
        self._bucket_versions: dict[tuple[str, str, int], list[int]] = {}
        self._pieces: dict[tuple[str, str], set[int]] = {}
        self._superseded: dict[tuple[str, str], list[int]] = {}
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                      f"LOCATION '{self.root}/{layer}'")

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def _new_version(self, table: str) -> str:
        return f"{table}__v{int(time.time() * 1000)}_{uuid.uuid4().hex[:6]}"

    def replace(self, layer: str, table: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Publish ``df`` as the new contents (and schema) of ``layer.table``."""
        version = self._new_version(table)
        target = self.qualified(layer, version)
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(target)
        self._made.add(target)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, table)} AS SELECT * FROM {target}")
        self._current[(layer, table)] = target
        versions = self._versions.setdefault((layer, table), [])
        versions.append(target)
        while len(versions) > 2:  # the last but one may still be read
            superseded = versions.pop(0)
            self.spark.sql(f"DROP TABLE IF EXISTS {superseded}")
            self._made.discard(superseded)
        return self.read(layer, table)

    def write_release(self, layer: str, table: str, df: DataFrame, release: int) -> DataFrame:
        """Write ``table`` as part of a release, unseen by its readers until
        :meth:`publish_release`; returns the rows as written."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.batch_table(layer, f"{table}__releases", columns)
        self.write_batch(layer, f"{table}__releases", df, release)
        self._releases.add((layer, table, release))
        return self.read(layer, f"{table}__releases").where(F.col("batch_id") == release).drop("batch_id")

    def publish_release(self, layer: str, tables: Sequence[str], release: int) -> None:
        """Show the release's tables to readers, all at once: their views
        follow one pointer, which a single small write moves. Earlier
        releases stay, as partitions of ``<table>__releases``."""
        pointer = self.batch_table(layer, "published_releases", "tables string")
        for table in tables:
            source = self.qualified(layer, f"{table}__releases")
            columns = ", ".join(f"`{c}`" for c in self.spark.table(source).columns if c != "batch_id")
            self.publish_sql_view(layer, table, f"SELECT {columns} FROM {source} "
                                                f"WHERE batch_id = (SELECT max(batch_id) FROM {pointer})")
        self.write_batch(layer, "published_releases", self.spark.createDataFrame([(", ".join(tables),)], "tables string").coalesce(1), release)

    def drop_older_copies(self) -> list[str]:
        """Drop every superseded version and release of the tables written in this run,
        also those that queries may still read. Returns the names of the ones that
        earlier runs made, which stay. State tables in buckets are not covered."""
        left = []
        for (layer, table), current in self._current.items():
            found = self.spark.sql(f"SHOW TABLES IN `{self.database(layer)}` LIKE '{table}__v*'").collect()
            for old in {self.qualified(layer, r.tableName) for r in found} - {current}:
                if old in self._made:
                    self.drop_staging(old)
                else:
                    left.append(old)
            self._versions[(layer, table)] = [current]
        for layer, table in {(layer, table) for layer, table, _ in self._releases}:
            name = self.qualified(layer, f"{table}__releases")
            newest = self.read(layer, "published_releases").agg({"batch_id": "max"}).first()[0]
            for release in {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()} - {newest}:
                if (layer, table, release) in self._releases:
                    self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (batch_id = {release})")
                else:
                    left.append(f"{name} (batch_id = {release})")
        return sorted(left)

    def publish_sql_view(self, layer: str, name: str, sql: str) -> None:
        """Expose a SQL query as a live view: nothing is copied, the text is
        re-planned on every read, and views may read other views."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")

    def current_version(self, layer: str, table: str) -> str | None:
        """The version table the view currently points at (written in this run)."""
        return self._current.get((layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def write_staging(self, layer: str, table: str, df: DataFrame) -> str:
        """Write a staging table private to this run; returns its name."""
        name = self.qualified(layer, f"{table}__staging_{uuid.uuid4().hex[:8]}")
        df.write.format("parquet").saveAsTable(name)
        self._made.add(name)
        return name

    def drop_staging(self, name: str) -> None:
        if name in self._made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._made.discard(name)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def batch_table(self, layer: str, table: str, schema: str) -> str:
        """Create (once) a table partitioned by ``batch_id`` for idempotent
        appends; ``schema`` is a DDL column list without ``batch_id``. Overwrites
        replace only the batches they hold."""
        name = self.qualified(layer, table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, batch_id BIGINT) "
                       f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch_id)")
        return name

    def write_batch(self, layer: str, table: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``: a replayed batch replaces its
        earlier write instead of adding to it (dynamic partition overwrite)."""
        name = self.qualified(layer, table)
        columns = [c for c in self.spark.table(name).columns if c != "batch_id"]
        # The view lives in the DataFrame's own session (inside foreachBatch
        # that is a clone of the caller's session).
        session = df.sparkSession
        view = f"_batch_{uuid.uuid4().hex[:12]}"
        df.select(*columns).createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (batch_id = {int(batch_id)}) "
                        f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM `{view}`")
        finally:
            session.catalog.dropTempView(view)

    def write_batches(self, layer: str, table: str, df: DataFrame) -> None:
        """Write all batches of ``df`` (its column ``batch_id``) in one pass;
        each replaces its earlier write, and other batches stay."""
        name = self.qualified(layer, table)
        df.select(*self.spark.table(name).columns).write.mode("overwrite").insertInto(name)

    def bucketed_table(self, layer: str, table: str, schema: str, buckets_column: str = "key_bucket",
                       buckets: int = BUCKETS) -> str:
        """Create (once) a state table kept in hash buckets of its key;
        ``schema`` is a DDL column list without the bucket column. The table
        keeps the number of buckets it was created with.

        Each write of a bucket is a partition of its own. The table is a view
        of the newest committed write of every bucket; its filter is on
        partition columns alone, so older writes are never scanned.
        """
        name = self.qualified(layer, table)
        rows, commits = self.qualified(layer, f"{table}__buckets"), self.qualified(layer, f"{table}__commits")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {rows} ({schema}, {buckets_column} INT, version BIGINT) "
                       f"USING parquet PARTITIONED BY ({buckets_column}, version) TBLPROPERTIES ('buckets' = '{buckets}')")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {commits} (bucket INT, version BIGINT) USING parquet")
        columns = ", ".join(f"`{c}`" for c in self.spark.table(rows).columns if c != "version")
        newest = f"SELECT collect_list(concat(bucket, '/', version)) FROM (SELECT bucket, max(version) AS version FROM {commits} GROUP BY bucket)"
        self.publish_sql_view(layer, table, f"SELECT {columns} FROM {rows} "
                                            f"WHERE array_contains(({newest}), concat({buckets_column}, '/', version))")
        return name

    def bucket_count(self, layer: str, table: str) -> int:
        """How many hash buckets a state table was created with."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, f'{table}__buckets')} ('buckets')")
        return int(found.first()["value"])

    def overwrite_buckets(self, layer: str, table: str, df: DataFrame, buckets_column: str = "key_bucket") -> None:
        """Replace exactly the buckets present in ``df``.

        The new buckets are written beside the old ones and then committed by
        one small write, so a crash at any point leaves the old contents
        whole. Other buckets are not touched: the cost follows the batch, not
        the table. Of the writes made in this run, those superseded before
        the last commit are dropped.
        """
        session = df.sparkSession
        version = time.time_ns()
        rows = f"{table}__buckets"
        columns = [c for c in session.table(self.qualified(layer, rows)).columns if c != "version"]
        # Dealt out by bucket, or every task would write a small file for each bucket. Spark splits large buckets.
        dealt = df.hint("rebalance", F.col(buckets_column))
        dealt.select(*columns, F.lit(version).alias("version")).write.insertInto(self.qualified(layer, rows))
        written = session.table(self.qualified(layer, rows)).where(F.col("version") == version)
        # One row per bucket, in one file: the commit happens whole or not at all.
        commit = written.select(F.col(buckets_column).alias("bucket"), "version").distinct().coalesce(1).persist()
        commit.write.insertInto(self.qualified(layer, f"{table}__commits"))
        self._drop_superseded(layer, rows, buckets_column, [r.bucket for r in commit.collect()], version)
        commit.unpersist()

    def _drop_superseded(self, layer: str, rows: str, buckets_column: str, buckets: list[int], version: int) -> None:
        old = []
        for bucket in buckets:
            made = self._bucket_versions.setdefault((layer, rows, bucket), [])
            made.append(version)
            while len(made) > 2:  # the last but one may still be read
                old.append(f"PARTITION ({buckets_column} = {bucket}, version = {made.pop(0)})")
        if old:
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, rows)} DROP IF EXISTS {', '.join(old)}")

    def merged_table(self, layer: str, table: str, rows: DataFrame) -> str:
        """Create (once) a table that keeps the smallest struct of every key. ``rows`` shows its
        two columns: the key, then the struct, whose fields become columns too (those that start
        with an underscore only serve the order).

        A merge writes its own rows alone, as a *piece*. The table is a view of the smallest
        struct per key over all pieces that the newest commit lists, so a crash at any point
        leaves the old contents, and merging the same rows again changes nothing.
        """
        key, best = rows.schema.fields
        pieces = self.batch_table(layer, f"{table}__pieces", f"`{key.name}` {key.dataType.simpleString()}, `{best.name}` {best.dataType.simpleString()}")
        commits = self.batch_table(layer, f"{table}__commits", "pieces array<bigint>, sizes array<bigint>")
        columns = ", ".join([f"`{key.name}`", *(f"`{best.name}`.`{f}` AS `{f}`" for f in best.dataType.fieldNames() if not f.startswith("_"))])
        self.publish_sql_view(layer, table, f"SELECT {columns} FROM (SELECT `{key.name}`, min(`{best.name}`) AS `{best.name}` FROM {pieces} "
                                            f"WHERE array_contains((SELECT max_by(pieces, batch_id) FROM {commits}), batch_id) GROUP BY `{key.name}`)")
        return self.qualified(layer, table)

    def merge_rows(self, layer: str, table: str, rows: DataFrame) -> None:
        """Merge ``rows`` (a key and its smallest struct) into a merged table.

        Beyond :data:`PIECES` pieces, the newest are written as one, back to the first that
        is larger than all after it. A row is so rewritten a few times as the table grows,
        not by every merge.
        """
        last = self.read(layer, f"{table}__commits").orderBy(F.desc("batch_id")).first()
        live = list(zip(last.pieces, last.sizes)) if last else []
        added = self._write_piece(layer, table, rows)
        if not added[1]:
            return
        live.append(added)
        replaced = []
        if len(live) > PIECES:
            while len(replaced) < 2 or (live and live[-1][1] <= sum(size for _, size in replaced)):
                replaced.append(live.pop())
            key, best = rows.columns
            some = self.read(layer, f"{table}__pieces").where(F.col("batch_id").isin([piece for piece, _ in replaced]))
            live.append(self._write_piece(layer, table, some.groupBy(key).agg(F.min(best).alias(best))))
        commit = self.spark.range(1).select(*(F.array(*(F.lit(p[i]).cast("long") for p in live)).alias(c) for i, c in enumerate(("pieces", "sizes"))))
        self.write_batch(layer, f"{table}__commits", commit, time.time_ns())
        if replaced:
            self._drop_pieces(layer, f"{table}__pieces", [piece for piece, _ in replaced])

    def _write_piece(self, layer: str, table: str, rows: DataFrame) -> tuple[int, int]:
        """Write a piece that no commit lists yet; returns its number and how many rows it has."""
        piece = time.time_ns()
        rows.select("*", F.lit(piece).alias("batch_id")).write.insertInto(self.qualified(layer, f"{table}__pieces"))
        self._pieces.setdefault((layer, f"{table}__pieces"), set()).add(piece)
        return piece, self.read(layer, f"{table}__pieces").where(F.col("batch_id") == piece).count()

    def _drop_pieces(self, layer: str, pieces: str, replaced: list[int]) -> None:
        """Drop what the last but one rewrite replaced; queries may still read what this one did."""
        old = self._superseded.get((layer, pieces), [])
        self._superseded[(layer, pieces)] = [p for p in replaced if p in self._pieces[(layer, pieces)]]
        if old:
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, pieces)} DROP IF EXISTS {', '.join(f'PARTITION (batch_id = {p})' for p in old)}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"
