"""A partitioned, merge-on-read Parquet table that supports upserts and deletes by key.

A merge appends only the changed rows. A read applies a partition's changes to its latest snapshot
with one anti join. Listing, reading and compaction are all per partition, so the cost of a merge
is its input plus an amortised share of the partitions it touches, regardless of total table size.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalpost import filesystem
from pedalpost.sinks.commits import (
    Commit,
    batch_label,
    commits,
    is_last_committed_batch,
    new_commit,
)

# Partition numbers are taken modulo this value, which bounds the size of any partition list.
MAX_PARTITIONS = 4096

_SNAPSHOT = "snapshot"


def id_range_partition_sql(column: str) -> str:
    """Return SQL to partition by ranges of ten million ids; increasing ids touch few partitions."""
    return f"{column} div 10000000"


def week_partition_sql(time_expr: str) -> str:
    """Return SQL for a timestamp's week number since the epoch, for use as a partition key."""
    return f"unix_date(date({time_expr})) div 7"


def explode_weeks(start: str, end: str, margin_seconds: int = 0) -> Column:
    """Explode into one row per week from ``start`` to ``end``, with a margin on both sides."""
    margin = f"INTERVAL {margin_seconds:d} SECONDS"
    bounds = (
        F.expr(week_partition_sql(time))
        for time in (f"{start} - {margin}", f"{end} + {margin}")
    )
    return F.explode(F.sequence(*bounds))


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``path``. Keys need not be unique but must not be null.

    ``partition`` is an integer SQL expression that depends only on the key. A partition is
    compacted into a new snapshot after ``compact_after`` merges have touched it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 32
    partition: str | None = None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions; later writes do not affect the result."""
        active = [
            (part, commit)
            for part, history in self._live(partitions).items()
            for commit in history
        ]
        merges = [
            (part, commit) for part, commit in active if commit.label != _SNAPSHOT
        ]
        snapshot = self._open(set(active) - set(merges)).drop("_commit", "_deleted")
        if not merges:
            return snapshot
        changes = self._open(merges)
        unchanged = snapshot.join(changes, list(self.keys), "left_anti")
        if len({commit for _, commit in merges}) > 1:
            commit_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
            )
            changes = changes.withColumn("_age", commit_rank).filter(F.col("_age") == 1)
        return (
            changes.filter(~F.col("_deleted"))
            .select(snapshot.columns)
            .unionByName(unchanged)
        )

    def read_appended(self, partitions: Collection[int]) -> DataFrame:
        """Read partitions of an append-only table without deduplicating.

        Unlike ``read``, this does not compare keys, so it needs no shuffle.
        """
        active = [
            (part, commit)
            for part, history in self._live(partitions).items()
            for commit in history
        ]
        return self._open(active).drop("_commit", "_deleted")

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the partitions in which the keys of ``rows`` are stored."""
        return [
            part
            for (part,) in rows.select(self._partition_number()).distinct().collect()
        ]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(rows, _SNAPSHOT, covered=self._partitions())

    def seed(self, rows: DataFrame) -> None:
        """Initialise the table with ``rows`` if it has no commits yet."""
        if not any(commits(self.spark, self.path)):
            self.replace(rows)

    def merge(
        self,
        rows: DataFrame,
        deleted: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for each of their keys.

        A row for which ``deleted`` is true is a tombstone: it deletes its key's existing rows and
        is not returned by ``read``. A ``batch_id`` makes the merge idempotent across retries.
        """
        if batch_id is not None and is_last_committed_batch(
            self.spark, self.path, batch_id
        ):
            return
        changes = rows.withColumn(
            "_deleted", F.lit(False) if deleted is None else deleted
        )
        affected_partitions = self._write(
            changes, "merge" if batch_id is None else batch_label(batch_id)
        )
        partitions_to_compact = [
            part
            for part, active_commits in self._live(affected_partitions).items()
            if sum(commit.label != _SNAPSHOT for commit in active_commits)
            >= self.compact_after
        ]
        if partitions_to_compact:
            self._write(
                self.read(partitions_to_compact),
                _SNAPSHOT,
                covered=partitions_to_compact,
            )

    def obsolete_folders(self) -> list[str]:
        """List superseded folders, which can be deleted once all earlier reads have finished."""
        return [
            self._folder(part, commit)
            for part, active_commits in self._live(None).items()
            for commit in self._written(part)
            if active_commits and commit.number < active_commits[-1].number
        ]

    def _write(
        self, rows: DataFrame, label: str, covered: Collection[int] = ()
    ) -> list[int]:
        """Commit rows and return their partitions; ``covered`` ones are created even if empty."""
        partitioned = rows.withColumn("_part", self._partition_number())
        if self.partition:
            partitioned = partitioned.hint("rebalance", "_part")
        with new_commit(self.spark, self.path, label) as commit:
            writer = partitioned.withColumn("_commit", F.lit(commit.name)).write
            writer.parquet(f"{self.path}/rows", "append", ["_part", "_commit"])
            for part in covered:
                filesystem.make_directory(self.spark, self._folder(part, commit))
        folders = filesystem.glob_paths(self.spark, self._folder("*", commit))
        return [int(folder.split("/")[-2].removeprefix("_part=")) for folder in folders]

    def _partition_number(self) -> Column:
        return F.pmod(F.expr(self.partition or "0"), F.lit(MAX_PARTITIONS)).cast("int")

    def _folder(self, part: int | str, commit: Commit) -> str:
        return f"{self.path}/rows/_part={part}/_commit={commit.name}"

    def _partitions(self) -> list[int]:
        names = filesystem.list_names(self.spark, f"{self.path}/rows")
        return [
            int(name.removeprefix("_part="))
            for name in names
            if name.startswith("_part=")
        ]

    def _written(self, part: int) -> list[Commit]:
        names = filesystem.list_names(self.spark, f"{self.path}/rows/_part={part}")
        return [Commit.named(name.removeprefix("_commit=")) for name in reversed(names)]

    def _live(self, partitions: Collection[int] | None) -> dict[int, list[Commit]]:
        """Return each partition's completed commits, from the newest back to its last snapshot."""
        active_commits, is_committed = {}, {}
        for part in self._partitions() if partitions is None else partitions:
            active_commits[part] = []
            for commit in self._written(part):
                if commit not in is_committed:
                    is_committed[commit] = filesystem.exists(
                        self.spark, commit.marker(self.path)
                    )
                if is_committed[commit]:
                    active_commits[part].append(commit)
                    if commit.label == _SNAPSHOT:
                        break
        return active_commits

    def _open(self, partition_commits: Collection[tuple[int, Commit]]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _commit string"
        )
        if not partition_commits:
            # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins.
            return reader.parquet().limit(0)
        folders = (
            self._folder(*partition_commit) for partition_commit in partition_commits
        )
        return (
            reader.option("basePath", f"{self.path}/rows")
            .parquet(*folders)
            .drop("_part")
        )
