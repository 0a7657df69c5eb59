"""A live folder as a stream that sees every file, hidden names included.

Spark's own file sources leave out names that start with '.' or '_'.  This one
lists the tree itself.  Each listing that finds new files is written to a log as
the next numbered entry, and the entry's number is the stream's offset.  A query
that starts again asks for the entries after its checkpoint and gets the same
files, none lost and none twice, even where a file carries an old time stamp.

The driver lists names only; contents are read by the tasks, in parts of bounded
size.  Files should appear whole (written elsewhere and renamed); one that changes
later is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.workspace import local_path

LISTING = "path string, modificationTime timestamp, length long, content binary"


def folder_source() -> type:
    """The data source class.

    It is defined in a function so that Spark sends it to its Python processes
    with its code, and the package need not be installed there.
    """
    import json

    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    class Files(InputPartition):
        def __init__(self, files: list):
            self.files = files

    class Reader(DataSourceStreamReader):
        part_bytes, part_files = 64 << 20, 1000

        def __init__(self, options: dict):
            self.root, self.log, self.suffix = options["root"], options["log"], options.get("suffix", "")
            self.last, self.seen = 0, None

        def open(self, place: str):
            from pyarrow import fs

            system, path = fs.FileSystem.from_uri(place)
            return system, path.rstrip("/")

        def entry(self, number: int) -> list:
            system, folder = self.open(self.log)
            with system.open_input_stream(f"{folder}/{number:012d}") as file:
                return json.loads(file.read())

        def initialOffset(self) -> dict:
            return {"entry": 0}

        def latestOffset(self) -> dict:
            from pyarrow import fs

            system, folder = self.open(self.log)
            if self.seen is None:
                system.create_dir(folder, recursive=True)
                names = (info.base_name for info in system.get_file_info(fs.FileSelector(folder)))
                self.last = max((int(name) for name in names if name.isdigit()), default=0)
                self.seen = {path for number in range(1, self.last + 1) for path, *_ in self.entry(number)}
            tree, root = self.open(self.root)
            new = []
            for info in tree.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
                path = info.path[len(root):]
                if info.type == fs.FileType.File and path.endswith(self.suffix) and path not in self.seen:
                    new.append((path, info.mtime_ns // 1000, info.size))
            if new:
                done = f"{folder}/{self.last + 1:012d}"
                with system.open_output_stream(f"{done}.part") as file:
                    file.write(json.dumps(sorted(new)).encode())
                system.move(f"{done}.part", done)
                self.last += 1
                self.seen.update(path for path, *_ in new)
            return {"entry": self.last}

        def partitions(self, start: dict, end: dict) -> list:
            parts, files, size = [], [], 0
            for number in range(start["entry"] + 1, end["entry"] + 1):
                for file in self.entry(number):
                    files.append(file)
                    size += file[2]
                    if size >= self.part_bytes or len(files) == self.part_files:
                        parts.append(Files(files))
                        files, size = [], 0
            return parts + [Files(files)] * bool(files)

        def read(self, partition: Files):
            from datetime import datetime, timedelta, timezone

            tree, root = self.open(self.root)
            for path, micros, _ in partition.files:
                with tree.open_input_stream(root + path) as file:
                    content = file.read()
                changed = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
                yield path, changed, len(content), content

    class Folder(DataSource):
        @classmethod
        def name(cls) -> str:
            return "live_folder"

        def schema(self) -> str:
            return LISTING

        def streamReader(self, schema) -> Reader:
            return Reader(dict(self.options))

    return Folder


def stream_folder(spark: SparkSession, root: str, log: str, suffix: str = "") -> DataFrame:
    """Stream the files below ``root`` whose names end with ``suffix``, at any depth, as a listing.

    ``path`` starts at ``root`` (``/sub/name.json``), exactly as the name is
    spelled.  ``log`` is a folder of the stream's own; a query that goes on from
    a checkpoint needs the log it started with.
    """
    spark.dataSource.register(folder_source())
    root, log = (local_path(place) or place for place in (root, log))
    return spark.readStream.format("live_folder").options(root=root, log=log, suffix=suffix).load()
