"""WARC files as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Call :func:`register` once per session. Reading gives one row per record, and one
with a ``fault`` per damaged place, as :func:`arcspark.sources.warc_files.read_warc`
does; each file is one task. Conditions on ``warc_type`` are applied before
records leave the reader. Writing takes the same columns, so that archives can be filtered
or regrouped with DataFrame operations alone.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from arcspark.session import filesystem
from arcspark.sources.warc_files import PLACE_FIELDS, RECORD_FIELDS, scan_files

SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), *PLACE_FIELDS, *RECORD_FIELDS,
    T.StructField("fault", T.StringType()), T.StructField("warc_type", T.StringType()),
])
MAX_FILE_BYTES = 1 << 30


def _record_type(headers: list[dict[str, str]] | None) -> str | None:
    return next((h["value"] for h in headers or [] if h["name"].lower() == "warc-type"), None)


class WarcReader(DataSourceReader):
    """One partition per ``.warc`` or ``.warc.gz`` file at or below the path."""

    def __init__(self, path: str) -> None:
        self.path, self.types = path, None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("warc_type",):
                wanted = set(f.value if isinstance(f, In) else [f.value])
                self.types = wanted if self.types is None else self.types & wanted
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        files, inner = filesystem(self.path)
        found = files.get_file_info(inner)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        below = files.get_file_info(fs.FileSelector(inner, recursive=True)) if found.type == fs.FileType.Directory else [found]
        # hidden folders hold the files of unfinished writes
        names = sorted(f.path for f in below if f.is_file and "/." not in f.path[len(inner):] and f.path.endswith((".warc", ".warc.gz")))
        return [InputPartition(self.path + name[len(inner):]) for name in names]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:  # no files
            return
        for batch in scan_files(iter([pa.RecordBatch.from_pydict({"path": [partition.value]})])):
            types = pa.array([_record_type(h) for h in batch.column("warc_headers").to_pylist()], pa.string())
            batch = pa.RecordBatch.from_arrays([*batch.columns, types], names=SCHEMA.fieldNames())
            yield batch if self.types is None else batch.filter(pc.is_in(types, pa.array(sorted(self.types), pa.string())))


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Names of the files that a task has completed in the staging folder."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes gzip WARC files, one member per record, rolled over at ``maxFileBytes``.

    Tasks write to a staging folder of this run. Files of the tasks that succeeded are moved
    to the path when all are done; those of lost or repeated tasks go with the folder.
    """

    def __init__(self, path: str, max_file_bytes: int) -> None:
        self.path, self.most, self.run = path.rstrip("/"), max_file_bytes, uuid.uuid4().hex

    def _staging(self):
        files, inner = filesystem(self.path)
        return files, inner, f"{inner}/.staging-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, _, staging = self._staging()
        files.create_dir(staging, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            columns = (batch.column(c) for c in ("warc_version", "warc_headers", "payload"))
            for version, headers, payload in zip(*columns):
                if not version.is_valid or not payload.is_valid:
                    raise ValueError("a row without warc_version or payload is no record; leave out rows with a fault")
                if out is None or size >= self.most:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{staging}/{names[-1]}", compression=None), 0
                fields = "".join(f"{h['name']}: {h['value']}\r\n" for h in headers.as_py() or [])
                member = gzip.compress(f"{version}\r\n{fields}\r\n".encode() + payload.as_py() + b"\r\n\r\n", mtime=0)
                out.write(member)
                size += len(member)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, inner, staging = self._staging()
        files.create_dir(inner, recursive=True)
        for message in messages:
            for name in message.names if message else []:
                files.move(f"{staging}/{name}", f"{inner}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, _, staging = self._staging()
        if files.get_file_info(staging).type.name == "Directory":
            files.delete_dir(staging)


class WarcSource(DataSource):
    """The ``warc`` format. Option ``maxFileBytes`` sets when written files are rolled over (1 GiB)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never replaced: write in append mode, or to a new folder")
        return WarcWriter(self.options["path"], int(self.options.get("maxFileBytes", MAX_FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with conditions passed on to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
