"""Delivered raster files turned into pixel rows, each source's files by its own reader.

A file is an ``.npz`` archive: the arrays ``lat``, ``lon`` and ``time`` are its
axes, ``nodata`` its sentinel if it has one, and every other array is a variable
of shape (time, lat, lon).  It may be gzipped, or lie in a zip with other
members.  A file that can't be read whole gives one error row and no pixels.
"""
from __future__ import annotations

import gzip
import io
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PIXEL_SCHEMA = ("path string, variable string, ts timestamp, lat double, lon double, value float, "
                "nodata double, error string")
PIXELS = pa.schema([
    ("path", pa.string()), ("variable", pa.string()), ("ts", pa.timestamp("us", "UTC")), ("lat", pa.float64()),
    ("lon", pa.float64()), ("value", pa.float32()), ("nodata", pa.float64()), ("error", pa.string())])
AXES = ("time", "lat", "lon")
GZIP_MAGIC = b"\x1f\x8b"


class Field(NamedTuple):
    """One variable at one time step; values has a row for each latitude."""

    variable: str
    ts: np.datetime64
    lats: np.ndarray
    lons: np.ndarray
    values: np.ndarray
    nodata: float | None


class Source(NamedTuple):
    """How to treat the files of a source.

    ``read`` takes the bytes of a file and gives its fields; it raises before
    the first one if the file is damaged.  With a ``cell_size`` in degrees, a
    cell belongs to every scene that its area overlaps, else to those that hold
    its centre.
    """

    read: Callable[[bytes], Iterator[Field]]
    cell_size: float = 0.0


#: Sources by the name that the datasets table gives them; a new one only needs an entry here.
SOURCES: dict[str, Source] = {}


def rasters_in(content: bytes, suffix: str = ".npz") -> list[zipfile.ZipFile]:
    """The archives in a file that may be gzipped, zipped or plain, checked to their last byte."""
    if content[:2] == GZIP_MAGIC:
        content = gzip.decompress(content)
    outer = zipfile.ZipFile(io.BytesIO(content))
    inner = sorted(name for name in outer.namelist() if name.endswith(suffix))
    found = [zipfile.ZipFile(io.BytesIO(outer.read(name))) for name in inner] or [outer]
    for archive in (outer, *found):
        # a zip cut short can end in a whole archive that it held
        if min((member.header_offset for member in archive.infolist()), default=1):
            raise ValueError("the archive is cut short")
        damaged = archive.testzip()
        if damaged:
            raise ValueError(f"damaged member {damaged}")
    return found


def _steps(archive: zipfile.ZipFile, name: str, shape: tuple[int, ...]) -> Iterator[np.ndarray]:
    """The time steps of a variable, read one by one, so that a month of hours never lies in memory whole."""
    with archive.open(f"{name}.npy") as file:
        version = np.lib.format.read_magic(file)
        header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        found, by_column, kind = header(file)
        if found != shape or by_column:
            raise ValueError(f"{name} has shape {found}, not {shape} by rows")
        size = kind.itemsize * shape[1] * shape[2]
        for _ in range(shape[0]):
            yield np.frombuffer(file.read(size), kind).reshape(shape[1:])


def read_npz(content: bytes) -> Iterator[Field]:
    """The fields of an ``.npz`` delivery."""
    opened = []
    for archive in rasters_in(content):
        def array(name, archive=archive):
            return np.load(io.BytesIO(archive.read(f"{name}.npy")), allow_pickle=False)

        names = [name.removesuffix(".npy") for name in archive.namelist()]
        time, lats, lons = map(array, AXES)
        nodata = float(array("nodata")) if "nodata" in names else None
        shape = (len(time), len(lats), len(lons))
        variables = [name for name in names if name not in (*AXES, "nodata")]
        for name in variables:
            next(_steps(archive, name, shape), None)  # a wrong shape shows here
        opened.append((archive, variables, time, lats, lons, nodata, shape))
    for archive, variables, time, lats, lons, nodata, shape in opened:
        for name in variables:
            for ts, values in zip(time, _steps(archive, name, shape), strict=True):
                yield Field(name, ts, lats, lons, values, nodata)


SOURCES |= {"http_tiff": Source(read_npz, 0.05), "reanalysis_queue": Source(read_npz), "model_archive": Source(read_npz)}


def _pixels(path: str, field: Field) -> pa.RecordBatch:
    n = field.values.size
    same = {"path": path, "variable": field.variable, "ts": field.ts.astype("datetime64[us]").item(), "nodata": field.nodata, "error": None}
    own = {"lat": np.repeat(field.lats, len(field.lons)), "lon": np.tile(field.lons, len(field.lats)), "value": field.values.reshape(-1)}
    return pa.RecordBatch.from_arrays(
        [pa.array(own[c.name], c.type) if c.name in own else pa.repeat(pa.scalar(same[c.name], c.type), n) for c in PIXELS],
        schema=PIXELS)


def scan_rasters(files: DataFrame) -> DataFrame:
    """Pixel rows of raster files, and an error row for each that can't be read.

    ``files`` has the columns ``path``, ``source`` (which names the reader) and
    ``content``.  Fields are decoded one at a time.
    """
    readers = {name: source.read for name, source in SOURCES.items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, source, content in zip(*(batch[k] for k in ("path", "source", "content")), strict=True):
                try:
                    if source.as_py() not in readers:
                        raise ValueError(f"no reader for source {source.as_py()}")
                    for field in readers[source.as_py()](content.as_py()):
                        yield _pixels(path.as_py(), field)
                except Exception as exc:
                    error = {"path": path.as_py(), "error": f"{type(exc).__name__}: {exc}"}
                    yield pa.RecordBatch.from_pylist([error], PIXELS)

    return files.select("path", "source", "content").mapInArrow(decode, PIXEL_SCHEMA)


def files_under(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The files in a folder of one source, as :func:`scan_rasters` takes them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.selectExpr("path", f"'{source}' as source", "content")
