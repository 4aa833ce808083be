"""A sink whose rows appear once all tasks have finished, each of them once.

Tasks write files of their own; only the final commit lists those that count.  So a task that
fails after writing, and is run again, leaves no row twice, and a write that fails as a
whole leaves none.  Writes carry a name: a name that was committed before adds nothing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def _folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@dataclass
class _Written(WriterCommitMessage):
    file: str


class CommittedWriter(DataSourceArrowWriter):
    def __init__(self, path: str, write_name: str):
        self.path, self.write_name = path, write_name

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        """Runs in a task: all its rows go to a new file."""
        files, root = _folder(self.path)
        file, writer = f"{uuid.uuid4().hex}.parquet", None
        with files.open_output_stream(f"{root}/data/{file}") as out:
            for batch in iterator:
                writer = writer or pq.ParquetWriter(out, batch.schema)
                writer.write_batch(batch)
            if writer:
                writer.close()
        if not writer:
            files.delete_file(f"{root}/data/{file}")
        return _Written(file if writer else "")

    def commit(self, messages: list[_Written | None]) -> None:
        files, root = _folder(self.path)
        target = f"{root}/commits/{self.write_name}.json"
        if files.get_file_info(target).type != FileType.NotFound:
            return self.abort(messages)
        draft = f"{root}/drafts/{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps({"files": [m.file for m in messages if m and m.file]}).encode())
        files.move(draft, target)

    def abort(self, messages: list[_Written | None]) -> None:
        """Delete what the finished tasks of this write have written."""
        files, root = _folder(self.path)
        for message in messages:
            if message and message.file:
                files.delete_file(f"{root}/data/{message.file}")


class CommittedFiles(DataSource):
    """``df.write.format("committed_files").option("path", ...).option("write_name", ...)``"""

    @classmethod
    def name(cls) -> str:
        return "committed_files"

    def writer(self, schema: StructType, overwrite: bool) -> CommittedWriter:
        if overwrite:
            raise ValueError("committed files are only appended to")
        return CommittedWriter(self.options["path"], self.options["write_name"])


def append_committed(df: DataFrame, path: str, write_name: str) -> None:
    """Add the rows of ``df`` to ``path``, a folder in a store that pyarrow can write to."""
    files, root = _folder(path)
    for part in ("data", "commits", "drafts"):
        files.create_dir(f"{root}/{part}")
    df.sparkSession.dataSource.register(CommittedFiles)
    df.write.format("committed_files").option("path", path).option("write_name", write_name).mode("append").save()


def read_committed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All committed rows; none before the first write."""
    files, root = _folder(path)
    if files.get_file_info(f"{root}/commits").type == FileType.NotFound:
        return spark.createDataFrame([], schema)
    listed = [f for r in spark.read.schema("files array<string>").json(f"{path}/commits").collect() for f in r.files]
    return spark.read.schema(schema).parquet(*[f"{path}/data/{f}" for f in listed]) if listed else spark.createDataFrame([], schema)
