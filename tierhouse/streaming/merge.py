"""Incrementally maintain a stored aggregate from a stream with arbitrarily late data.

Late rows must not be dropped, so a streaming aggregation could never evict its state. Merging each micro-batch into the
table would rewrite most of it, since a batch's keys span the table. Instead, each batch appends its partial aggregates,
and a view merges them with earlier ones on read. Once the appended parts outgrow the base part, all are compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.joins import Dimension, star_join
from tierhouse.runtime import folders
from tierhouse.runtime.lineage import intermediate_tables, materialize
from tierhouse.sinks.database import Database
from tierhouse.streaming.sinks import writer_for

BATCH_ID = "batch_id"
_APPENDED, _FOLDED = "new", "all"
# Cap the number of parts: each adds a catalog partition and at least one file to open.
_MAX_PARTS = 256


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An incrementally updated aggregate, exposed as the view ``table`` over the stored ``<table>_parts``.

    ``prepare`` turns a batch into partial aggregates, such as a count per key, and ``lookups`` enrich them with
    dimension attributes. ``totals`` are the SQL aggregate expressions that merge the partials, grouped by ``keys``.
    Re-aggregating their output must give the same result, and they may use ``batch_id`` to order rows by recency.
    ``shown`` lists the view's columns as SQL expressions.
    """

    table: str
    prepare: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    totals: Mapping[str, str]
    lookups: Sequence[Dimension] = ()
    shown: Sequence[str] = ("*",)

    @property
    def parts(self) -> str:
        """The name of the table of partial aggregates."""
        return f"{self.table}_parts"

    def start(
        self, stream: DataFrame, database: Database, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        A batch replayed after a restart is detected by its batch ID and published without being rewritten.
        """
        root = database.current_folder(self.table)
        allocator = folders.FolderAllocator(database.spark)
        if not database.exists(self.table):
            schema = self._fold(
                star_join(self.prepare(stream), self.lookups).withColumn(
                    BATCH_ID, F.lit(0)
                )
            ).schema
            database.attach(
                self.parts, schema.add(BATCH_ID, "long"), root, partition_by=[BATCH_ID]
            )
            self._show(database, self._live_parts(database))
        superseded_folders: list[str] = []

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_parts = self._live_parts(database)
            if batch_id not in previous_parts:
                sizes = [
                    folders.size(database.spark, folder)
                    for folder in previous_parts.values()
                ]
                kind = (
                    _FOLDED
                    if len(sizes) >= _MAX_PARTS or sum(sizes[1:]) > sum(sizes[:1])
                    else _APPENDED
                )
                folder = allocator.new(root, prefix=f"{batch_id:012d}-{kind}-")
                self._write(
                    batch_df,
                    batch_id,
                    list(previous_parts) if kind == _FOLDED else [],
                    database,
                    folder,
                )
            live_parts = self._live_parts(database)
            self._show(database, live_parts)
            if superseded_ids := previous_parts.keys() - live_parts.keys():
                database.drop_partitions(
                    self.parts, [BATCH_ID], [(part_id,) for part_id in superseded_ids]
                )
                # Retain superseded parts until the next compaction so in-flight reads can finish.
                while superseded_folders:
                    allocator.discard(superseded_folders.pop())
                superseded_folders.extend(
                    previous_parts[part_id] for part_id in superseded_ids
                )

        return (
            writer_for(stream, database, self.table, interval)
            .foreachBatch(process_batch)
            .start()
        )

    def read(self, database: Database) -> DataFrame:
        """Refresh the parts table and return the current aggregates."""
        database.refresh(self.parts)
        return database.read(self.table)

    def catch_up(self, stream: DataFrame, database: Database) -> DataFrame:
        """Process all available rows and return the updated aggregates."""
        self.start(stream, database).awaitTermination()
        return self.read(database)

    def _fold(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(
            *[F.expr(expr).alias(name) for name, expr in self.totals.items()]
        )

    def _write(
        self,
        batch_df: DataFrame,
        batch_id: int,
        ids_to_compact: Sequence[int],
        database: Database,
        folder: str,
    ) -> None:
        """Write a batch's aggregates to ``folder``, merged with the earlier parts in ``ids_to_compact``."""
        with intermediate_tables():
            partials = self.prepare(batch_df)
            if self.lookups:
                # Materialize first: the join scans its input several times and prunes the dimensions if it is small.
                partials = star_join(materialize(partials), self.lookups)
            partials = partials.withColumn(BATCH_ID, F.lit(batch_id))
            if ids_to_compact:
                previous_partials = database.read(self.parts).filter(
                    F.col(BATCH_ID).isin(ids_to_compact)
                )
                partials = partials.select(*previous_partials.columns).union(
                    previous_partials
                )
            database.write_folder(self._fold(partials), folder)

    def _live_parts(self, database: Database) -> dict[int, str]:
        """Return the completed part folders from the latest compaction onward, keyed and ordered by batch ID."""
        root = database.current_folder(self.table)
        live_parts = {}
        for name in reversed(folders.children(database.spark, root)):
            batch_id, kind, *_ = name.split("-")
            if folders.is_complete(database.spark, f"{root}/{name}"):
                live_parts[int(batch_id)] = f"{root}/{name}"
                if kind == _FOLDED:
                    break
        return dict(reversed(live_parts.items()))

    def _show(self, database: Database, live_parts: Mapping[int, str]) -> None:
        """Point the view at the live parts. The switch is one catalog update, so readers never see a partial batch."""
        database.add_partitions(
            self.parts,
            [BATCH_ID],
            {(batch_id,): path for batch_id, path in live_parts.items()},
        )
        keys = ", ".join(self.keys)
        aggs = ", ".join(f"{expr} AS {name}" for name, expr in self.totals.items())
        live_filter = f"{BATCH_ID} BETWEEN {min(live_parts, default=0)} AND {max(live_parts, default=-1)}"
        agg_query = f"SELECT {keys}, {aggs} FROM {database.qualified(self.parts)} WHERE {live_filter} GROUP BY {keys}"
        database.create_view(
            self.table, f"SELECT {', '.join(self.shown)} FROM ({agg_query})"
        )
