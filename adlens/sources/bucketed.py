"""Tables in hash buckets, with versions that share what has not changed.

Each table's rows lie in folders, one for each hash bucket of its key. A version is one
small manifest that names the folder of every bucket, so an update writes only the
buckets it touches, several tables change together, and earlier versions stay readable.
Tables that only grow are kept as loads instead: folders that a manifest adds up.

Data folders are written first and the manifest last: what an interrupted update leaves
behind is named nowhere and never read. A store has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class Manifest:
    """What a version consists of: schemas by table, folders by table and bucket, and folders of loads."""

    number: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, dict[str, str]] = field(default_factory=dict)
    loads: dict[str, list[str]] = field(default_factory=dict)


class BucketStore:
    """Versioned tables under one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 64):
        self.spark, self.root, self.n_buckets = spark, root.rstrip("/"), n_buckets
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _names(self, *parts: str) -> list[str]:
        folder = self._path(*parts)
        return [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []

    def versions(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        return sorted(int(n.removesuffix(".json")) for n in self._names("versions") if n.endswith(".json") and n[0] != ".")

    def manifest(self, version: int | None = None) -> Manifest:
        """The manifest of a version, by default the newest; an empty one before the first."""
        if version is None:
            version = max(self.versions(), default=0)
        if not version:
            return Manifest()
        stream = self._fs.open(self._path("versions", f"{version:09d}.json"))
        try:
            return Manifest(**json.loads(bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))))
        finally:
            stream.close()

    def bucket(self, *key: str) -> Column:
        """The bucket of a row with these key columns."""
        return F.pmod(F.xxhash64(*key), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, *key: str) -> list[int]:
        """The buckets that `rows` fall into: at most `n_buckets` numbers."""
        return [r[0] for r in rows.select(self.bucket(*key)).distinct().collect()]

    def read(self, table: str, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """A bucketed table, or only some of its buckets."""
        manifest = self.manifest(version)
        schema = StructType.fromJson(json.loads(manifest.schemas[table]))
        folders = [f"{self.root}/{f}" for b, f in manifest.buckets[table].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read_loads(self, table: str, partitioned_by: str | None = None, version: int | None = None) -> DataFrame:
        """All loads of a growing table, with '' restored where its partition column was empty."""
        manifest = self.manifest(version)
        if not manifest.loads.get(table):
            raise ValueError(f"{table} has no loads yet")
        schema = StructType.fromJson(json.loads(manifest.schemas[table]))
        folders = [f"{self.root}/{table}/{name}" for name in manifest.loads[table]]
        # The schema is given, so that folder names are read as text and no file is opened for it.
        loads = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
        return loads.select(*[F.coalesce(c, F.lit("")).alias(c) if c == partitioned_by else F.col(c) for c in schema.names])

    def write_load(self, table: str, rows: DataFrame, partition_by: str | None = None) -> tuple[str, str]:
        """Write rows of a growing table; they belong to it once `commit` gets the result."""
        name = f"load={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(f"{self.root}/{table}/{name}")
        return name, rows.schema.json()

    def commit(self, changed: dict[str, tuple[DataFrame, list[str], list[int] | None]] | None = None,
               loads: dict[str, tuple[str, str]] | None = None) -> int:
        """Make changes visible together as a new version and return its number.

        `changed` gives for each bucketed table its rows, its key, and the buckets that
        these rows replace (None: all). `loads` gives results of `write_load`.
        """
        new = self.manifest()
        new.number += 1
        for table, (rows, key, touched) in (changed or {}).items():
            folder = f"{table}/{uuid.uuid4().hex}"
            new.schemas[table] = rows.schema.json()
            kept = {} if touched is None else {b: f for b, f in new.buckets.get(table, {}).items() if int(b) not in touched}
            if touched is None or touched:
                (rows.withColumn("_bucket", self.bucket(*key)).repartition("_bucket")
                 .write.partitionBy("_bucket").parquet(f"{self.root}/{folder}"))
                written = [n for n in self._names(folder) if n.startswith("_bucket=")]
                kept |= {n.removeprefix("_bucket="): f"{folder}/{n}" for n in written}
            new.buckets[table] = kept
        for table, (name, schema) in (loads or {}).items():
            new.schemas[table] = schema
            new.loads.setdefault(table, []).append(name)
        self._publish(new)
        return new.number

    def _publish(self, manifest: Manifest) -> None:
        """Write the manifest beside its place and move it there, so no reader sees half of it."""
        name = f"{manifest.number:09d}.json"
        draft, final = self._path("versions", f".{uuid.uuid4().hex}"), self._path("versions", name)
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(manifest.__dict__).encode()))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"version {manifest.number} of {self.root} was written by someone else")
