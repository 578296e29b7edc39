"""Polyline shapefile sets (``.shp`` + ``.shx`` + ``.dbf``) as a partitioned Spark source.

Layout follows the public ESRI Shapefile Technical Description and the dBASE III
table format. Files are read by byte ranges through a file-system layer, so a path may name
shared storage (such as ``s3://`` or ``hdfs://``) as well as a local folder. The driver only reads file sizes: the record count of a set is
``(size(.shx) - 100) / 8``, which is cut into ranges of record numbers. Each task
reads its slice of the ``.shx`` index, then the contiguous byte range of its
records in ``.shp`` and the fixed-width rows of ``.dbf``, and yields Arrow batches.

Rows: ``file, record_no`` (0-based in the file), ``shape_type``, ``coords``
(``array<struct<x, y>>``) and ``parts`` (start offsets) for polyline and null
shapes (other shape types, and polylines without parts, give NULL ``coords``
and ``parts``), and ``attrs``, a
map of attribute name to text with trailing blanks removed ('' for empty).
"""

from __future__ import annotations

import struct
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SHAPE_SCHEMA = (
    "file string, record_no long, shape_type int, "
    "coords array<struct<x:double,y:double>>, parts array<int>, attrs map<string,string>"
)
POLYLINE = 3
HEADER_BYTES = 100


class ShapefileRange(InputPartition):
    """Records ``start`` (inclusive) to ``end`` (exclusive) of one shapefile set."""

    def __init__(self, shp: str, start: int, end: int):
        super().__init__((shp, start, end))
        self.shp, self.start, self.end = shp, start, end


def _open(uri: str):
    """The file system that ``uri`` names and the path on it; a plain path is a local one."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if ":" not in uri.split("/", 1)[0]:
        return LocalFileSystem(), uri
    return FileSystem.from_uri(quote(uri, safe="/:?=&%@+,;~"))


def _slice(uri: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start``, or fewer at its end; nothing else is read."""
    fs, path = _open(uri)
    with fs.open_input_file(path) as fh:
        return fh.read_at(size, start)


def _size(uri: str) -> int | None:
    """Bytes of a file, or None if there is none."""
    fs, path = _open(uri)
    return fs.get_file_info(path).size


def _sets(uri: str) -> list[str]:
    if uri.lower().endswith(".shp"):
        return [uri]
    from pyarrow.fs import FileSelector

    fs, path = _open(uri)
    names = (f.base_name for f in fs.get_file_info(FileSelector(path)) if f.is_file)
    return sorted(f"{uri.rstrip('/')}/{n}" for n in names if n.lower().endswith(".shp"))


def _sibling(shp: str, ext: str) -> str:
    return shp[:-4] + ext


def _dbf_layout(uri: str) -> tuple[int, int, list[tuple[str, int]]]:
    """Header size, row size and the name and width of each field."""
    header_len, rec_len = struct.unpack("<HH", _slice(uri, 8, 4))
    head, fields = _slice(uri, 32, header_len - 32), []
    for at in range(0, len(head) - 31, 32):
        if head[at] == 0x0D:
            break
        fields.append((head[at:at + 11].split(b"\x00", 1)[0].decode("ascii"), head[at + 16]))
    return header_len, rec_len, fields


class ShapefileReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.per_task = int(options.get("recordsPerPartition", "20000"))
        self.charset = options.get("charset", "utf-8")

    def partitions(self):
        parts = []
        for shp in _sets(self.path):
            n = (_size(_sibling(shp, ".shx")) - HEADER_BYTES) // 8
            for s in range(0, n, self.per_task):
                parts.append(ShapefileRange(shp, s, min(n, s + self.per_task)))
        return parts or [ShapefileRange("", 0, 0)]

    def read(self, partition: ShapefileRange):
        import numpy as np
        import pyarrow as pa

        if partition.end <= partition.start:
            return
        start, end = partition.start, partition.end
        count = end - start
        index = _slice(_sibling(partition.shp, ".shx"), HEADER_BYTES + 8 * start, 8 * count)
        index = np.frombuffer(index, dtype=">i4").reshape(count, 2)
        offsets = index[:, 0].astype(np.int64) * 2
        lengths = index[:, 1].astype(np.int64) * 2
        first, last = int(offsets[0]), int(offsets[-1] + 8 + lengths[-1])
        blob = _slice(partition.shp, first, last - first)

        shape_types = np.empty(count, dtype=np.int32)
        xs, ys, coord_off, part_vals, part_off = [], [], [0], [], [0]
        valid = np.zeros(count, dtype=bool)
        for i in range(count):
            pos = int(offsets[i]) - first + 8
            st = struct.unpack_from("<i", blob, pos)[0]
            shape_types[i] = st
            if st == POLYLINE:
                n_parts, n_points = struct.unpack_from("<ii", blob, pos + 36)
                p = np.frombuffer(blob, dtype="<i4", count=n_parts, offset=pos + 44)
                pts = np.frombuffer(blob, dtype="<f8", count=2 * n_points, offset=pos + 44 + 4 * n_parts)
                xs.append(pts[0::2])
                ys.append(pts[1::2])
                part_vals.append(p)
                # A polyline without parts is an empty geometry: NULL coords and parts.
                valid[i] = n_parts > 0
                coord_off.append(coord_off[-1] + n_points)
                part_off.append(part_off[-1] + n_parts)
            elif st == 0:
                valid[i] = True
                coord_off.append(coord_off[-1])
                part_off.append(part_off[-1])
            else:
                coord_off.append(coord_off[-1])
                part_off.append(part_off[-1])
        # A null shape has no geometry at all: NULL coords, like any non-line shape.
        has_geom = valid & (shape_types == POLYLINE)
        x = np.concatenate(xs) if xs else np.zeros(0)
        y = np.concatenate(ys) if ys else np.zeros(0)
        pv = np.concatenate(part_vals).astype(np.int32) if part_vals else np.zeros(0, dtype=np.int32)
        mask = pa.array(~has_geom)
        points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], names=["x", "y"])
        coords = pa.ListArray.from_arrays(pa.array(coord_off, type=pa.int32()), points, mask=mask)
        parts = pa.ListArray.from_arrays(pa.array(part_off, type=pa.int32()), pa.array(pv), mask=mask)

        attrs = self._attributes(partition, start, count, pa)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([partition.shp.rsplit("/", 1)[-1]] * count, type=pa.string()),
                pa.array(np.arange(start, end, dtype=np.int64)),
                pa.array(shape_types),
                coords,
                parts,
                attrs,
            ],
            names=["file", "record_no", "shape_type", "coords", "parts", "attrs"],
        )
        yield batch

    def _attributes(self, partition: ShapefileRange, start: int, count: int, pa):
        dbf = _sibling(partition.shp, ".dbf")
        keys, vals, offs = [], [], [0]
        if _size(dbf) is None:
            return pa.MapArray.from_arrays(pa.array([0] * (count + 1), type=pa.int32()),
                                           pa.array([], type=pa.string()), pa.array([], type=pa.string()))
        header_len, rec_len, fields = _dbf_layout(dbf)
        rows = _slice(dbf, header_len + rec_len * start, rec_len * count)
        for i in range(count):
            rec = rows[i * rec_len:(i + 1) * rec_len]
            pos = 1
            for name, width in fields:
                raw = rec[pos:pos + width]
                pos += width
                keys.append(name)
                vals.append(raw.decode(self.charset, errors="replace").rstrip(" \x00"))
            offs.append(len(keys))
        return pa.MapArray.from_arrays(pa.array(offs, type=pa.int32()), pa.array(keys, type=pa.string()),
                                       pa.array(vals, type=pa.string()))


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(folder_or_shp)``; options
    ``recordsPerPartition`` (default 20000) and ``charset`` of the ``.dbf`` text."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return SHAPE_SCHEMA

    def reader(self, schema) -> ShapefileReader:
        return ShapefileReader(self.options)


def read_shapefiles(spark: SparkSession, path: str, records_per_partition: int = 20000,
                    charset: str = "utf-8") -> DataFrame:
    """Read every shapefile set under ``path`` in parallel record ranges."""
    spark.dataSource.register(ShapefileDataSource)
    return (
        spark.read.format("shapefile")
        .option("recordsPerPartition", str(records_per_partition))
        .option("charset", charset)
        .load(path)
    )


def road_link_records(shapes: DataFrame, attributes: tuple[str, ...] = ("LINK_ID", "ROAD_RANK", "ROAD_NAME")) -> DataFrame:
    """Lift named attributes out of the map as columns ('' when absent)."""
    cols = [F.coalesce(F.try_element_at(F.col("attrs"), F.lit(a)), F.lit("")).alias(a.lower()) for a in attributes]
    return shapes.select("file", "record_no", "shape_type", "coords", "parts", *cols)
