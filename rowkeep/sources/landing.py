"""Landing folders: list pending files, and move or delete them once they are loaded.

Spark's file index skips empty files and names that start with `_` or `.`, but a load must account for every file.
This module therefore lists folders itself and writes the result to a manifest in shared storage. The driver keeps
only the totals, and file I/O runs on the executors.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from rowkeep import storage
from rowkeep.functions.sql import literal, quote_identifiers
from rowkeep.session import from_records, materialize, get_parallelism, new_scratch_path

# File metadata available from a listing. If it all matches a known file, the file is recognized without being opened.
FILE_IDENTITY_COLUMNS = ["file_name", "size", "modified_ns"]

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
        "arrived_at": pa.timestamp("us"),
    }
)
_LISTING_SPARK_SCHEMA = from_arrow_schema(
    _LISTING_ARROW_SCHEMA, prefer_timestamp_ntz=True
)
_FILES_PER_MANIFEST_PART = 100_000
# Stored digests depend on this size.
_DIGEST_CHUNK_BYTES = 32 << 20
_BYTES_PER_TASK = 32 << 20
_FILES_PER_TASK = 2_000
_MIN_BYTES_PER_TASK = 1 << 20
_MIN_FILES_PER_TASK = 150


@dataclass(frozen=True)
class FileListing:
    """Files on `filesystem`, as rows of `path`, `file_name`, `size`, `modified_ns` and `arrived_at`.

    `count`, `total_bytes` and `largest_bytes` are upper bounds used to estimate the workload without a Spark job.
    """

    files: DataFrame
    filesystem: FileSystem
    count: int
    total_bytes: int
    largest_bytes: int

    @property
    def tasks(self) -> int:
        """The number of tasks to use for these files. Spark cannot infer the workload from small metadata rows."""
        min_tasks = math.ceil(
            self.total_bytes / _BYTES_PER_TASK + self.count / _FILES_PER_TASK
        )
        max_useful_tasks = math.ceil(
            self.total_bytes / _MIN_BYTES_PER_TASK + self.count / _MIN_FILES_PER_TASK
        )
        return max(
            1,
            min_tasks,
            min(max_useful_tasks, get_parallelism(self.files.sparkSession)),
        )

    def only(self, files: DataFrame) -> FileListing:
        """Return a copy of this listing for a subset of its files, or for the same files with different columns."""
        return replace(self, files=files)

    def stored(self) -> FileListing:
        """Materialize this listing to a new manifest, with exact totals."""
        return _materialize_listing(self.files, self.filesystem)

    def spread(self, files: DataFrame) -> DataFrame:
        """Repartition rows derived from this listing into `tasks` partitions."""
        return files.repartition(self.tasks)

    def with_digests(self) -> DataFrame:
        """Return the files with a `digest` column: the SHA-256 of the content, or of a large file's chunk digests."""
        filesystem = self.filesystem

        @arrow_udf("string")
        def chunk_digest(paths: pa.Array, offsets: pa.Array) -> pa.Array:
            digests = []
            for path, offset in zip(
                paths.to_pylist(), offsets.to_pylist(), strict=True
            ):
                with filesystem.open_input_file(path) as file:
                    chunk = file.read_at(
                        min(_DIGEST_CHUNK_BYTES, file.size() - offset), offset
                    )
                digests.append(hashlib.sha256(chunk).hexdigest())
            return pa.array(digests, pa.string())

        offsets_sql = f"sequence(0L, greatest(size - 1, 0), {_DIGEST_CHUNK_BYTES}L)"
        chunks_df = self.files.selectExpr("*", f"explode({offsets_sql}) AS offset")
        digests_df = self.spread(chunks_df).withColumn(
            "digest", chunk_digest("path", "offset")
        )
        if self.largest_bytes <= _DIGEST_CHUNK_BYTES:
            return digests_df.drop("offset")
        concat_digests_sql = (
            "array_join(sort_array(collect_list(struct(offset, digest))).digest, '')"
        )
        file_digest = expr(
            f"IF(count(*) = 1, min(digest), sha2({concat_digests_sql}, 256)) AS digest"
        )
        return digests_df.groupBy(*quote_identifiers(self.files.columns)).agg(
            file_digest
        )


class LandingZone:
    """The folders that vendors deliver files to. Relative paths are resolved against `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    def uri(self, folder: str) -> str:
        return storage.qualify_path(self.spark, storage.resolve_path(self.root, folder))

    def list(self, folder: str, extensions: tuple[str, ...] = ("",)) -> FileListing:
        """List the files directly in `folder` that end in one of `extensions`, ignoring case.

        A file's `arrived_at` is its modification time in UTC.
        """
        uri = self.uri(folder)
        manifest_path = new_scratch_path(self.spark, "listing")
        part_stats = []
        for batch in storage.list_in_batches(uri, _FILES_PER_MANIFEST_PART):
            if files := [
                file
                for file in batch
                if file.is_file and file.path.lower().endswith(extensions)
            ]:
                buffer = pa.BufferOutputStream()
                pq.write_table(pa.table(_to_listing_batch(files)), buffer)
                storage.write_bytes_atomic(
                    f"{manifest_path}/{len(part_stats)}.parquet",
                    buffer.getvalue().to_pybytes(),
                )
                part_stats.append(
                    (
                        len(files),
                        sum(file.size for file in files),
                        max(file.size for file in files),
                    )
                )
        if not part_stats:
            return FileListing(
                from_records(self.spark, [], _LISTING_SPARK_SCHEMA),
                storage.resolve_filesystem(uri)[0],
                0,
                0,
                0,
            )
        counts, total_sizes, max_sizes = zip(*part_stats, strict=True)
        manifest_df = self.spark.read.schema(_LISTING_SPARK_SCHEMA).parquet(
            manifest_path
        )
        return FileListing(
            manifest_df,
            storage.resolve_filesystem(uri)[0],
            sum(counts),
            sum(total_sizes),
            max(max_sizes),
        )

    def look_up(self, folder: str, names_df: DataFrame) -> FileListing:
        """Find the files in `folder` by `names_df.file_name`. Executors stat each one, avoiding a directory listing."""
        filesystem, path = storage.resolve_filesystem(self.uri(folder))

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_infos = filesystem.get_file_info(
                    [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
                )
                yield _to_listing_batch(file for file in file_infos if file.is_file)

        return _materialize_listing(
            names_df.select("file_name")
            .distinct()
            .mapInArrow(stat_files, _LISTING_SPARK_SCHEMA),
            filesystem,
        )

    def move(self, listing: FileListing, destinations: Mapping[str, str]) -> None:
        """Move files, keeping their base names. `destinations` maps SQL predicates on the files to target folders.

        Nothing is overwritten: on a name collision, the file goes into a subfolder named after its modification
        time. Files that are missing or were modified since the listing are skipped, so an interrupted task or run
        is safe to retry.
        """
        filesystem, when_clauses = listing.filesystem, []
        for condition, folder in destinations.items():
            target_filesystem, target_path = storage.resolve_filesystem(
                self.uri(folder)
            )
            if not target_filesystem.equals(filesystem):
                raise ValueError(
                    f"{folder} must be on the file system of the files that move there"
                )
            when_clauses.append(f"WHEN {condition} THEN {literal(target_path)}")

        def move_file(path: str, file_name: str, modified_ns: int, place: str) -> None:
            if filesystem.get_file_info(path).mtime_ns != modified_ns:
                return
            while (
                filesystem.get_file_info(f"{place}/{file_name}").type
                != FileType.NotFound
            ):
                place = f"{place}/{modified_ns}"
            filesystem.create_dir(place)
            filesystem.move(path, f"{place}/{file_name}")

        moves_df = listing.files.selectExpr(
            "path",
            "file_name",
            "modified_ns",
            f"CASE {' '.join(when_clauses)} END AS place",
        )
        _for_each_row(listing.spread(moves_df.where("place IS NOT NULL")), move_file)

    def delete(self, listing: FileListing) -> int:
        """Retain all the files and return their count. This library never deletes files that it did not write."""
        return listing.files.count()


class ScratchLandingZone(LandingZone):
    """A temporary landing zone for one run, populated from a table of files, e.g. to replay archived deliveries."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "landing"))

    def deliver(self, files: DataFrame) -> None:
        """Atomically write one file for each row of `folder`, `file_name` and `content`."""
        filesystem, root = storage.resolve_filesystem(self.root)
        filesystem.create_dir(f"{root}/.incoming")

        def write_file(folder: str, file_name: str, content: bytes) -> None:
            path = posixpath.normpath(f"{root}/{folder}/{file_name}")
            if not path.startswith(f"{root}/"):
                raise ValueError(f"{folder}/{file_name} lies outside the landing zone")
            temp_path = f"{root}/.incoming/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(content)
            filesystem.create_dir(posixpath.dirname(path))
            filesystem.move(temp_path, path)

        _for_each_row(
            files.selectExpr(
                "folder", "file_name", "CAST(content AS BINARY) AS content"
            ),
            write_file,
        )

    def delete(self, listing: FileListing) -> int:
        """Delete the listed files inside this zone, which only `deliver` writes to, and return the count of the rest."""
        filesystem, root = storage.resolve_filesystem(self.root)

        def delete_file(path: str) -> bool:
            is_in_zone = posixpath.normpath(path).startswith(f"{root}/")
            if is_in_zone and filesystem.get_file_info(path).is_file:
                filesystem.delete_file(path)
            return not is_in_zone

        return _for_each_row(listing.spread(listing.files.select("path")), delete_file)


def write_scratch_files(files: DataFrame) -> FileListing:
    """Write each row's `content` to a scratch file and return a listing with `path`, `size` and the other columns."""
    filesystem, folder = storage.resolve_filesystem(
        new_scratch_path(files.sparkSession, "files")
    )
    filesystem.create_dir(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [f"{folder}/{uuid.uuid4().hex}" for _ in range(len(batch))]
            for path, content in zip(paths, batch.column("content"), strict=True):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content").append_column(
                "path", pa.array(paths, pa.string())
            )

    with_size_df = files.selectExpr(
        "*", "CAST(octet_length(content) AS BIGINT) AS size"
    )
    written_df = with_size_df.mapInArrow(
        write_files, with_size_df.drop("content").selectExpr("*", "'' AS path").schema
    )
    return _materialize_listing(written_df, filesystem)


def _to_listing_batch(files: Iterable[FileInfo]) -> pa.RecordBatch:
    records = (
        (file.path, file.base_name, file.size, file.mtime_ns, file.mtime_ns // 1000)
        for file in files
    )
    rows = [
        dict(zip(_LISTING_ARROW_SCHEMA.names, record, strict=True))
        for record in records
    ]
    return pa.RecordBatch.from_pylist(rows, _LISTING_ARROW_SCHEMA)


def _materialize_listing(files: DataFrame, filesystem: FileSystem) -> FileListing:
    observation = Observation()
    metric_exprs = ("count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 0)")
    materialized_df = materialize(files.observe(observation, *map(expr, metric_exprs)))
    return FileListing(materialized_df, filesystem, *observation.get.values())


def _for_each_row(rows: DataFrame, action: Callable[..., bool | None]) -> int:
    """Call `action` on the executors with each row's columns as keyword arguments, and count the truthy results."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "answers": [
                    sum(
                        bool(action(**row))
                        for batch in batches
                        for row in batch.to_pylist()
                    )
                ]
            }
        )

    return sum(
        result.answers
        for result in rows.mapInArrow(process_partition, "answers BIGINT").collect()
    )
