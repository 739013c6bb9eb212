"""Raster files as they arrive, all made up here: in containers, damaged, and delivered again."""
import gzip
import io
import os
import tempfile
import zipfile
from datetime import date, datetime

import numpy as np

from gridcube.plans import deliveries
from gridcube.sources import rasters

DAYS = np.array(["2023-05-01", "2023-05-02"], "datetime64[s]")


def raster(variable, values, **more):
    out = io.BytesIO()
    np.savez_compressed(out, lat=[41.0, 40.0], lon=[352.0], time=DAYS, **{variable: np.array(values, "float32").reshape(2, 2, 1)}, **more)
    return out.getvalue()


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name.replace("_", "."), content)
    return out.getvalue()


def test_every_member_of_a_zip_is_read(spark):
    folder = tempfile.mkdtemp(prefix="gridcube-rasters-")
    both = zipped(rain_npz=raster("rain", [3, np.nan, 4, 5]), snow_npz=raster("snow", [1, 2, 3, 4]), notes_txt=b"read me")
    for name, content in {"both.npz": both, "damaged.npz": both[:900], "page.npz": b"<html>", "text.gz": gzip.compress(b"text")}.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    rows = rasters.scan_rasters(rasters.files_under(spark, folder, "http_tiff")).collect()
    good = [(r.variable, r.ts.day, r.lat, r.value) for r in rows if r.error is None]
    assert len(good) == 8 and ("rain", 1, 41.0, 3.0) in good and ("snow", 2, 40.0, 4.0) in good
    assert sorted(r.path.rsplit("/")[-1] for r in rows if r.error) == ["damaged.npz", "page.npz", "text.gz"]


def test_the_newest_delivery_wins_in_any_order(spark, monkeypatch):
    monkeypatch.setitem(rasters.SOURCES, "post", rasters.Source(rasters.read_npz))  # a source of our own needs no more
    old = raster("prcp", [1, 2, 3, -5], nodata=np.float64(-5))
    files = [("a", 1, old), ("b", 3, raster("prcp", [10, np.nan, 30, 40])), ("c", 2, raster("prcp", [7, 7, 7, 7])),
             ("d", 9, old[:200]), ("f", 9, b""), ("e", 9, raster("other", [0, 0, 0, 0]))]
    rows = [(path, "gauges", "2023a", "post", None, datetime(2023, 6, day), len(content), content) for path, day, content in files]
    files = spark.createDataFrame(rows, "path string, dataset string, version string, source string, sentinel double, "
                                        "delivered_at timestamp, size_bytes bigint, content binary")
    outputs = spark.createDataFrame([("gauges", "2023a", "rain", "prcp")], "dataset string, version string, variable string, daily_source string")
    scenes = spark.createDataFrame([("valley", -9.0, 39.0, -7.0, 42.0)], "scene string, west double, south double, east double, north double")
    results = []
    for portions in (["a", "b", "c", "d", "e", "f"],), (["b", "d"], ["a", "e", "f"], ["c"], ["a", "b", "c", "d", "e", "f"]), (["a", "d", "e", "f"],):
        folder = tempfile.mkdtemp(prefix="gridcube-load-")
        for portion in portions:
            deliveries.load_files(files.where(files.path.isin(portion)), outputs, scenes, folder)
        cube = spark.read.schema(deliveries.CUBE).parquet(f"{folder}/cube")
        results.append({(r.day, r.lat, r.lon): (r.value, r.path) for r in cube.collect()})
        assert cube.count() == 4 and spark.read.parquet(f"{folder}/set_aside").count() == 2
        ledger = spark.read.parquet(f"{folder}/ledger").select("scene", "variable", "day", "state").distinct().collect()
        assert sorted(map(tuple, ledger)) == [("valley", "rain", date(2023, 5, d), "written") for d in (1, 2)]
    may = [date(2023, 5, 1), date(2023, 5, 2)]
    assert results[0] == results[1] == {(may[0], 41.0, -8.0): (10.0, "b"), (may[0], 40.0, -8.0): (None, "b"),
                                        (may[1], 41.0, -8.0): (30.0, "b"), (may[1], 40.0, -8.0): (40.0, "b")}
    assert results[2][may[1], 40.0, -8.0] == (None, "a")
