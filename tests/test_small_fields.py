"""Grids, daily values, tiles and addresses of invented fields, with every expected value worked out by hand."""
from datetime import date, datetime, timedelta

from gridcube.operators import audit, config, cube, daily, tiles

DAY1, DAY2, DAY3 = (date(2023, 5, d) for d in (1, 2, 3))
CELL = "dataset string, version string, variable string, day date, lat double, lon double, value float"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def field(variable, day, cells):
    return [("gauges", "a", variable, day, lat, lon, value) for (lat, lon), value in cells.items()]


def test_axes_come_from_the_first_field(spark):
    cells = field("rain", DAY1, {(1.0, 5.0): 1.0, (1.26, 5.0): 1.0, (1.26, 6.0): 1.0, (9.0, 5.0): 1.0}) + field("rain", DAY2, {(1.1, 5.0): 1.0})
    scenes = spark.createDataFrame([("valley", 2, 4.0, 0.0, 7.0, 2.0), ("edge", 1, 6.0, 0.0, 7.0, 2.0)],
                                   "scene string, scene_id int, west double, south double, east double, north double")
    axes = cube.derive_axes(spark.createDataFrame(cells, CELL), scenes)
    assert rows(axes.where("scene = 'valley'").select("axis", "idx", "coord")) == [("lat", 0, 1.0), ("lat", 1, 1.26), ("lon", 0, 5.0), ("lon", 1, 6.0)]
    # the scene with the smaller id has one latitude only
    assert rows(audit.grid_resolution(axes, scenes)) == [("gauges", "a", "valley", 0.26)]


def test_dense_and_wide_views(spark):
    cells = spark.createDataFrame(field("rain", DAY1, {(1.0, 5.0): 1.0, (1.0, 6.0): 2.0, (2.0, 5.0): 3.0, (2.0, 6.0): None})
                                  + field("rain", DAY3, {(1.0, 5.0): 5.0, (1.0, 6.0): 6.0, (2.0, 6.0): 8.0}), CELL)
    dense = cube.dense_view(cells, cube.field_grids(cells)).select("day", "lat", "lon", "value")
    assert rows(dense) == [
        (DAY1, 1.0, 5.0, 1.0), (DAY1, 1.0, 6.0, 2.0), (DAY1, 2.0, 5.0, 3.0), (DAY1, 2.0, 6.0, None),
        (DAY2, 1.0, 5.0, None), (DAY2, 1.0, 6.0, None), (DAY2, 2.0, 5.0, None), (DAY2, 2.0, 6.0, None),
        (DAY3, 1.0, 5.0, 5.0), (DAY3, 1.0, 6.0, 6.0), (DAY3, 2.0, 5.0, None), (DAY3, 2.0, 6.0, 8.0)]
    both = spark.createDataFrame(field("rain", DAY1, {(1.0, 5.0): 1.0}) + field("snow", DAY1, {(1.0, 5.0): 4.0, (2.0, 5.0): 0.5}), CELL)
    assert rows(cube.wide_view(both, ["rain", "snow"])) == [(DAY1, 1.0, 5.0, 1.0, 4.0), (DAY1, 2.0, 5.0, None, 0.5)]


def test_zoom_levels_ignore_no_data(spark):
    # Three cells in the north-west corner of a tile, one far off its lattice.
    cells = field("rain", DAY1, {(9.975, 0.025): 1.0, (9.975, 0.075): 4.0, (9.925, 0.025): None, (9.825, 0.025): 10.0, (5.01, 5.01): 99.0})
    levels = tiles.overviews(spark.createDataFrame(cells, CELL))
    assert levels.count() == 100**2 + 50**2 + 25**2
    assert rows(levels.where("value is not null").select("factor", "by", "bx", "value")) == [(2, 0, 0, 2.5), (2, 1, 0, 10.0), (4, 0, 0, 5.0), (8, 0, 0, 5.0)]


def test_daily_statistics_and_their_windows(spark):
    start = datetime(2023, 5, 1)
    hours = [("t", start + timedelta(hours=h), 1.0, 350.0, float(h), start) for h in range(25)]
    hourly = spark.createDataFrame(hours, "variable string, ts timestamp, lat double, lon double, value float, ingested_at timestamp")
    sources = [("gauges", "a", "hot", None, "t", "max"), ("gauges", "a", "mild", None, "t", "mean"), ("gauges", "a", "total", None, "t", "sum"),
               ("gauges", "a", "rain", "prcp", "t", "max"), ("gauges", "a", "idle", None, None, None)]
    routes = config.route_variables(spark.createDataFrame(
        sources, "dataset string, version string, variable string, daily_source string, hourly_source string, hourly_statistic string"))
    assert rows(routes.select("variable", "route", "source", "statistic")) == [
        ("hot", "hourly", "t", "max"), ("idle", "skip", None, None), ("mild", "hourly", "t", "mean"), ("rain", "daily", "prcp", None), ("total", "hourly", "t", "sum")]
    found = daily.daily_stats(hourly, routes).select("variable", "day", "lon", "value")
    assert rows(found) == [("hot", DAY1, -10.0, 23.0), ("mild", DAY1, -10.0, 11.5), ("total", DAY1, -10.0, 300.0)]
    assert rows(daily.daily_mean(hourly).select("day", "value")) == [(DAY1, 11.5)]


def test_object_keys_and_tile_counts(spark):
    def key(day, tile, suffix=".tif"):
        return f"gauges/a/rain_max/{tile}/gauges_rain_max_{day}_{tile}{suffix}"

    keys = [key("20230501", "n00e000"), key("20230501", "n00e010"), key("20230502", "n00e000"), key("20230532", "n00e000"),
            key("20230502", "n00e010", ".tif.part1"), "gauges/a/rain_max/n00e000/notes.tif", "readme.tif"]
    objects = spark.createDataFrame([(k, 7, datetime(2023, 5, 9)) for k in keys], "object_key string, size_bytes bigint, last_modified timestamp")
    inventory = tiles.archive_inventory(objects)
    assert rows(inventory.select("variable", "day", "tile_id")) == [("rain_max", DAY1, "n00e000"), ("rain_max", DAY1, "n00e010"), ("rain_max", DAY2, "n00e000")]
    assert rows(tiles.tile_coverage(inventory)) == [("gauges", "a", "rain_max", 3, 2, DAY1, DAY2, 1, 2)]
    assert rows(tiles.short_tile_dates(inventory).select("day", "n_tiles", "max_tiles")) == [(DAY2, 1, 2)]
