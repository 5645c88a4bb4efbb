"""A versioned Parquet table with one row per key and support for upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import IntegralType, StringType

from clickmill.operators.dedupe import first_per_key
from clickmill.operators.frames import null_safe_join, create_empty_df, union_all
from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.ordering import max_before, scan_large_groups
from clickmill.operators.skew import fits_broadcast
from clickmill.sources.filesystem import exists, glob
from clickmill.workspace import materialize, scratch_scope

# Path of a snapshot's index of per-file key ranges. The underscore hides it from Spark's readers.
_RANGE_INDEX_PATH = "_index/ranges"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: the latest snapshot under ``root`` plus subsequent change layers.

    Each write creates a versioned directory, such as ``snapshot/version=<n>`` or
    ``changes/version=<n>``, which is committed only once Spark writes its ``_SUCCESS`` marker. An
    interrupted write therefore leaves the previous version intact. Cleanup of older directories is
    left to the owner's retention policy. Key comparison is null-safe. Concurrent writers are not
    supported. If ``schema`` is set, the table reads as empty before its first write.

    Upsert cost scales with the size of the change rather than the table. Snapshots are
    range-partitioned by key, so a lookup opens only the files that could contain its keys; small
    tables can disable this with ``ranged=False``. After ``max_changes`` upserts, the changes are
    compacted into one layer. The snapshot is rewritten only once they reach ``rewrite_share`` of
    its row count.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    schema: str | None = None
    max_changes: int = 16
    rewrite_share: float = 0.2
    ranged: bool = True

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        return max(self._versions("snapshot") + self._versions("changes"), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before`` was written."""
        if self.schema and self.version() is None:
            return create_empty_df(self.spark, self.schema)
        snapshot_path, *change_paths = self._layers(before)
        if not change_paths:
            return self.spark.read.parquet(snapshot_path)
        changes_df = self._changes(change_paths)
        changed_keys_df = changes_df.select(*self.keys)
        affected_df, unaffected_df = self._divide(
            snapshot_path, None if fits_broadcast(changed_keys_df) else changes_df
        )
        candidates_df, passthrough_df = self._sift(affected_df, changed_keys_df)
        unchanged_df = null_safe_join(
            candidates_df, changed_keys_df, self.keys, "left_anti"
        )
        return union_all(
            [
                unaffected_df,
                passthrough_df,
                unchanged_df,
                self._latest(changes_df, change_paths),
            ]
        )

    def matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the stored rows whose keys appear in ``df``."""
        keys_df = materialize(df.select(*self.keys).distinct())
        snapshot_path, *change_paths = layer_paths = self._layers(before)
        stored_df = self._divide(snapshot_path, keys_df)[0].withColumn(
            "_layer", lit(-1)
        )
        if change_paths:
            stored_df = stored_df.unionByName(self._changes(change_paths))
        candidates_df = self._sift(
            stored_df.filter(build_key_range_filter(keys_df)), keys_df
        )[0]
        matched_df = null_safe_join(candidates_df, keys_df, self.keys, "left_semi")
        return self._latest(matched_df, layer_paths)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        snapshot_path = self._folder(
            "snapshot", self._next_version() if version is None else version
        )
        self._write(df.orderBy(*self.keys) if self.ranged else df, snapshot_path)
        snapshot_df = self.spark.read.schema(df.schema).parquet(snapshot_path)
        if self.ranged and len(snapshot_df.inputFiles()) > 1:
            key = struct(*self.keys)
            by_file = snapshot_df.groupBy("_metadata.file_name")
            ranges_df = by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
            self._write(ranges_df, f"{snapshot_path}/{_RANGE_INDEX_PATH}")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows by key. Keys must be unique within ``df``.

        Streaming jobs pass the batch id as ``version``, so replaying a batch is idempotent.
        """
        version = self._next_version() if version is None else version
        if not self._versions("snapshot", before=version):
            self.replace(df, version)
            return
        self._write(df, self._folder("changes", version))
        snapshot_path, *change_paths = self._layers()
        if len(change_paths) < self.max_changes:
            return
        compacted_df = self._latest(self._changes(change_paths), change_paths)
        if (
            compacted_df.count()
            < self.rewrite_share * self.spark.read.parquet(snapshot_path).count()
        ):
            self._write(compacted_df, self._folder("folded", version))
        else:
            self.compact()

    def merge(
        self, df: DataFrame, resolve_conflicts: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with its matching stored rows, apply ``resolve_conflicts`` and upsert."""
        with scratch_scope(self.spark):
            if self.version() is not None:
                df = df.unionByName(self.matching(df))
            self.upsert(resolve_conflicts(df))

    def compact(self) -> None:
        """Compact the changes into a new snapshot. The table's rows and version stay the same."""
        if len(self._layers()) > 1:
            with scratch_scope(self.spark):
                self.replace(self.read(), self.version())

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed to read or replay the current version."""
        current_version = self.version()
        if not self._versions("snapshot", before=current_version):
            return []
        layer_types = ("snapshot", "folded", "changes")
        required_paths = self._layers(before=current_version)
        older_paths = (
            self._folder(t, v)
            for t in layer_types
            for v in self._versions(t, current_version)
        )
        return [path for path in older_paths if path not in required_paths]

    def _divide(
        self, snapshot_path: str, keys_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split a snapshot into rows from files that may contain the keys and rows from the rest."""
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if keys_df is None or not exists(
            self.spark, f"{snapshot_path}/{_RANGE_INDEX_PATH}/_SUCCESS"
        ):
            return snapshot_df, snapshot_df.limit(0)
        # When sorted together, each key follows the lower bound of the only file that may contain it.
        ranges_df = self.spark.read.parquet(f"{snapshot_path}/{_RANGE_INDEX_PATH}")
        lower_bounds_df = ranges_df.selectExpr(
            "low AS key", "false AS wanted", "struct(high, file_name) AS file"
        )
        bounds_and_keys_df = lower_bounds_df.union(
            keys_df.select(struct(*self.keys), lit(True), lit(None))
        )
        with_file_df = scan_large_groups(
            bounds_and_keys_df, [], ["key", "wanted"], last=max_before(col("file"))
        )
        candidate_files_df = (
            with_file_df.filter("wanted AND key <= last.high")
            .select("last.file_name")
            .distinct()
        )
        candidate_files = {name for (name,) in candidate_files_df.collect()}
        pruned_files = {
            path.rpartition("/")[2] for path in snapshot_df.inputFiles()
        } - candidate_files
        reader = self.spark.read.schema(snapshot_df.schema)
        return tuple(
            reader.parquet(*(f"{snapshot_path}/{name}" for name in names))
            for names in (candidate_files, pruned_files)
        )

    def _sift(
        self, stored_df: DataFrame, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into candidates for the key join and rows that can skip its shuffle."""
        if fits_broadcast(keys_df):
            return stored_df, stored_df.limit(0)
        return KeyFilter(keys_df, self.keys).split(stored_df)

    def _changes(self, change_paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spark.read.parquet(change_paths[0]).schema)
        layer_dfs = (
            reader.parquet(path).withColumn("_layer", lit(i))
            for i, path in enumerate(change_paths)
        )
        return union_all(layer_dfs)

    def _latest(self, df: DataFrame, layer_paths: Sequence[str]) -> DataFrame:
        latest_df = (
            first_per_key(df, self.keys, [desc("_layer")])
            if len(layer_paths) > 1
            else df
        )
        return latest_df.drop("_layer")

    def _layers(self, before: int | None = None) -> list[str]:
        """Return the table's layer paths, oldest first: a snapshot and its subsequent changes."""
        snapshot_versions = self._versions("snapshot", before)
        if not snapshot_versions:
            raise FileNotFoundError(f"No complete version of the table in {self.root}")
        layers = [("snapshot", snapshot_versions[-1])]
        layers += [
            ("folded", v)
            for v in self._versions("folded", before)[-1:]
            if v > snapshot_versions[-1]
        ]
        layers += [
            ("changes", v)
            for v in self._versions("changes", before)
            if v > layers[-1][1]
        ]
        return [self._folder(*layer) for layer in layers]

    def _versions(self, layer_type: str, before: int | None = None) -> list[int]:
        success_markers = glob(self.spark, f"{self._folder(layer_type, '*')}/_SUCCESS")
        versions = sorted(
            int(path.split("/")[-2].removeprefix("version="))
            for path in success_markers
        )
        return [version for version in versions if before is None or version < before]

    def _next_version(self) -> int:
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def _folder(self, layer_type: str, version: int | str) -> str:
        return f"{self.root}/{layer_type}/version={version}"

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, mode="overwrite")


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a cheap, never-null predicate that is true for every row with a key in ``keys_df``.

    Ids tend to increase over time, so new rows span a narrow range of the first key column. Pushing
    that range down lets the scan skip row groups outside it.
    """
    if not isinstance(keys_df.schema[0].dataType, IntegralType | StringType):
        return lit(True)
    first_key = col(keys_df.columns[0])
    min_key, max_key = keys_df.agg(F.min(first_key), F.max(first_key)).first()
    if min_key is None:
        return first_key.isNull()
    return first_key.isNull() | first_key.between(min_key, max_key)
