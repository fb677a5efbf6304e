"""Position logs of travel devices: impossible positions corrected, and moves between grid squares."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Speeds in km/h above which a leg of a spike is suspect, and no device travels.
SPIKE_SPEED, TOP_SPEED = 200.0, 1000.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees (haversine)."""
    half = (F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
            + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _km(a: tuple[float, float], b: tuple[float, float]) -> float:
    half = (math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2)
    return 2 * EARTH_KM * math.asin(math.sqrt(min(half, 1.0)))


def _mark_too_fast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Status of positions sorted by device and time: whether one can be reached from the last accepted one.

    Only that last position is kept from row to row, however long a log is.
    """
    device, at, place = None, 0, (0.0, 0.0)
    for batch in batches:
        ids, times, status = (batch.column(c).to_pylist() for c in ("device_id", "micros", "status"))
        places = zip(*(np.radians(batch.column(c).to_numpy(zero_copy_only=False).astype(float)).tolist() for c in ("latitude", "longitude")), strict=True)
        for i, here in enumerate(places):
            if status[i] != "ok":
                continue
            if ids[i] == device and _km(place, here) * 3.6e9 > TOP_SPEED * (times[i] - at):
                status[i] = "too_fast"
            else:
                device, at, place = ids[i], times[i], here
        yield batch.set_column(batch.schema.get_field_index("status"), "status", pa.array(status, pa.string()))


def clean_tracks(positions: DataFrame) -> DataFrame:
    """Every position with a ``status``; all but the ``ok`` ones are put on the line between their neighbours.

    ``invalid``: a coordinate is NULL or out of range, or both are 0. ``v_shape``: a spike, whose legs from the valid
    position before and to the next are faster than 200 km/h and more than twice as long as the way between those two.
    ``too_fast``: over 1,000 km/h from the last ``ok`` position. Coordinates that are not ``ok`` are interpolated by
    time between the nearest ``ok`` positions, or taken from the only one; without any they are NULL. Rows equal in
    ``device_id`` and ``recorded_at`` are copies.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))
    rows = (positions.select("device_id", "recorded_at", "latitude", "longitude").dropDuplicates(["device_id", "recorded_at"])
            .withColumns({"valid": valid, "micros": F.unix_micros("recorded_at")}))
    near = Window.partitionBy("device_id", "valid").orderBy("micros")
    place = F.struct("latitude", "longitude", "micros")
    rows = rows.withColumns({"a": F.lag(place).over(near), "b": F.lead(place).over(near)})
    a, b = F.col("a"), F.col("b")
    before, after = distance_km(a.latitude, a.longitude, lat, lon), distance_km(lat, lon, b.latitude, b.longitude)
    direct = distance_km(a.latitude, a.longitude, b.latitude, b.longitude)
    spike = ((before * 3.6e9 > SPIKE_SPEED * (F.col("micros") - a.micros)) & (after * 3.6e9 > SPIKE_SPEED * (b.micros - F.col("micros")))
             & (before > 2 * direct) & (after > 2 * direct))
    status = F.when(~F.col("valid"), "invalid").when(spike, "v_shape").otherwise("ok")
    marked = (rows.select("device_id", "recorded_at", "micros", "latitude", "longitude", status.alias("status"))
              .repartition("device_id").sortWithinPartitions("device_id", "micros")
              .mapInArrow(_mark_too_fast, "device_id bigint, recorded_at timestamp, micros bigint, latitude double, longitude double, status string"))
    ok = F.when(F.col("status") == "ok", place)
    past = Window.partitionBy("device_id").orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("device_id").orderBy(F.col("micros").desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = marked.withColumns({"a": F.last(ok, ignorenulls=True).over(past), "b": F.last(ok, ignorenulls=True).over(ahead)})

    def corrected(name: str) -> Column:
        between = a[name] + (b[name] - a[name]) * (F.col("micros") - a.micros) / (b.micros - a.micros)
        return F.when(F.col("status") == "ok", F.col(name)).otherwise(F.coalesce(between, a[name], b[name])).alias(name)

    return found.select("device_id", "recorded_at", corrected("latitude"), corrected("longitude"), "status")


def grid_square(lat: Column, lon: Column) -> Column:
    """Six digits for a square of about ten kilometres: two for each degree row and column, then its eighths.

    Rows are two thirds of a degree high and split into eight; columns are one degree wide. NULL outside latitudes
    20 to 46 and longitudes 122 to 154.
    """
    parts = [F.lpad(F.floor(lat * 1.5).cast("string"), 2, "0"), F.lpad((F.floor(lon) - 100).cast("string"), 2, "0"),
             (F.floor(lat * 12) % 8).cast("string"), (F.floor(lon * 8) % 8).cast("string")]
    return F.when(lat.between(20, 46) & lon.between(122, 154), F.concat(*parts))


def route_flows(tracks: DataFrame) -> DataFrame:
    """Moves between grid squares over all ``tracks``: from, to, all moves and the devices that made one.

    Positions outside the grid are passed over, so a device moves between the squares of two positions that follow
    each other in it, however far apart in time.
    """
    rows = tracks.select("device_id", "recorded_at", grid_square(F.col("latitude"), F.col("longitude")).alias("to_square")).where("to_square is not null")
    order = Window.partitionBy("device_id").orderBy("recorded_at")
    moves = rows.withColumn("from_square", F.lag("to_square").over(order)).where("from_square <> to_square")
    return (moves.groupBy("from_square", "to_square", "device_id").count().groupBy("from_square", "to_square")
            .agg(F.sum("count").alias("moves"), F.count("device_id").alias("devices")))
