"""Station and sensor dimensions from the station sheet and the sensor catalog.

The catalog is fetched from a web service as one JSON entry per station key:
``{"tipoestacion", "subsistema", "sensores", "nombres"}``. Fetches repeat
over time, so every job first takes each key's latest entry. ``tipoestacion``
is either a string (``"Embalse"``) or an array (``["E"]``); its first
character or element is the station type code. ``nombres[i]`` names
``sensores[i]``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.geo import utm30_to_lonlat
from hydrolake.functions.parsing import loose_decimal_comma
from hydrolake.functions.timeparts import ntz_literal
from hydrolake.operators.joins import join_dimension

ENTRY_SCHEMA = ("tipoestacion string, subsistema string, sensores array<string>, "
                "nombres array<string>")

STATION_COLUMNS = ("station_id", "name", "province", "type_description", "x", "y", "z",
                   "type", "subsystem", "geom_25830", "geom_4326")


def parse_entry(entry: Column) -> Column:
    return F.from_json(entry, ENTRY_SCHEMA)


def type_code(tipoestacion: Column) -> Column:
    """First element of an array value, else the first character of the string."""
    return F.when(F.startswith(F.ltrim(tipoestacion), F.lit("[")),
                  F.get_json_object(tipoestacion, "$[0]")).otherwise(F.substring(tipoestacion, 1, 1))


def latest_entries(catalog: DataFrame) -> DataFrame:
    """Each station key's entry of its latest fetch, parsed.

    Columns: station_key, station_id (key as bigint, NULL if not an integer),
    fetched_at, type, subsystem, sensores, nombres. Exact duplicate rows of a
    fetch collapse; a fetch never holds two different entries for one key.
    """
    latest = (catalog.groupBy("station_key")
              .agg(F.max_by(F.struct("fetched_at", "entry"), F.col("fetched_at")).alias("e"))
              .select("station_key", "e.fetched_at", "e.entry"))
    return parsed_entries(latest)


def parsed_entries(entries: DataFrame) -> DataFrame:
    e = parse_entry(F.col("entry"))
    return entries.select(
        "station_key",
        F.col("station_key").try_cast("bigint").alias("station_id"),
        "fetched_at",
        type_code(e["tipoestacion"]).alias("type"),
        e["subsistema"].alias("subsystem"),
        e["sensores"].alias("sensores"),
        e["nombres"].alias("nombres"))


def typed_stations(sheet: DataFrame) -> DataFrame:
    """The station sheet with coordinates read as doubles (decimal comma)."""
    return sheet.select("station_id", "name", "province", "type_description",
                        *[loose_decimal_comma(F.col(c)).alias(c) for c in ("x", "y", "z")])


def station_positions(stations: DataFrame) -> DataFrame:
    """Typed stations with ``longitude``/``latitude`` reprojected from UTM 30N."""
    lon, lat = utm30_to_lonlat(F.col("x"), F.col("y"))
    return stations.withColumns({"longitude": lon, "latitude": lat})


def master_data_build(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """The station dimension: typed coordinates, type code, subsystem, both points.

    Stations without a catalog entry keep NULL type, subsystem and geometries;
    catalog keys of no station add nothing.
    """
    entries = latest_entries(catalog).where(F.col("station_id").isNotNull())
    # Two keys naming one id ("7", "07") would duplicate a station: keep the latest.
    entries = (entries.groupBy("station_id")
               .agg(F.max_by(F.struct("type", "subsystem"),
                             F.struct("fetched_at", "station_key")).alias("c"))
               .select("station_id", "c.type", "c.subsystem", F.lit(True).alias("matched")))
    stations = join_dimension(typed_stations(sheet), entries, "station_id", "left")
    lon, lat = utm30_to_lonlat(F.col("x"), F.col("y"))
    matched = F.col("matched").isNotNull()
    return stations.select(
        "station_id", "name", "province", "type_description", "x", "y", "z",
        F.when(matched, F.col("type")).alias("type"),
        F.when(matched, F.col("subsystem")).alias("subsystem"),
        F.when(matched, F.struct(F.col("x").alias("x"), F.col("y").alias("y"))).alias("geom_25830"),
        F.when(matched, F.struct(lon.alias("x"), lat.alias("y"))).alias("geom_4326"))


def station_publish(stations: DataFrame) -> DataFrame:
    """The published station table: numeric longitude/latitude instead of geometries."""
    return (stations.withColumns({"longitude": F.col("geom_4326.x"),
                                  "latitude": F.col("geom_4326.y")})
            .drop("geom_25830", "geom_4326"))


def sensor_rows(entries: DataFrame) -> DataFrame:
    """One row per listed sensor of each entry, paired with its name by position.

    ``name`` is NULL when ``nombres`` is shorter than ``sensores``; extra names
    are ignored. Columns: station_id, position, sensor_id, name.
    """
    return entries.select(
        "station_id", F.posexplode("sensores").alias("position", "sensor_id"), "nombres"
    ).select("station_id", F.col("position").cast("int").alias("position"), "sensor_id",
             F.get(F.col("nombres"), F.col("position")).alias("name"))


def sensor_dimension(catalog: DataFrame) -> DataFrame:
    """Sensors of every key's latest entry that have a name."""
    return sensor_rows(latest_entries(catalog)).where(F.col("name").isNotNull())


def sensor_rejects(catalog: DataFrame) -> DataFrame:
    """Listed sensors without a name at their position (reported, not loaded)."""
    return (sensor_rows(latest_entries(catalog)).where(F.col("name").isNull())
            .withColumn("reason", F.lit("no name at position")))


def catalog_entry_count(catalog: DataFrame) -> DataFrame:
    """Number of station entries in the latest catalog."""
    return latest_entries(catalog).agg(F.count("*").alias("catalog_entries"))


def key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part: (table_name, key_text, occurrences)."""
    counted = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (counted.where((F.col("occurrences") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"), text.alias("key_text"),
                    "occurrences"))


def dimension_key_check(sheet: DataFrame, sensors: DataFrame) -> DataFrame:
    """Violations of the station key (station_id, name) and the sensor key (sensor_id)."""
    return key_violations(sheet, "stations", ["station_id", "name"]).unionByName(
        key_violations(sensors, "sensors", ["sensor_id"]))


def catalog_station_mismatch(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Station ids found only in the sheet or only among the latest catalog keys."""
    entries = (latest_entries(catalog).where(F.col("station_id").isNotNull())
               .groupBy("station_id")
               .agg(F.max_by(F.size("sensores"), F.struct("fetched_at", "station_key"))
                    .alias("sensors")))
    in_catalog = entries.withColumn("in_catalog", F.lit(True))
    in_sheet = sheet.select("station_id").distinct().withColumn("in_sheet", F.lit(True))
    both = in_sheet.join(in_catalog, "station_id", "full")
    return (both.where(F.col("in_sheet").isNull() | F.col("in_catalog").isNull())
            .select("station_id",
                    F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.col("sensors").cast("int").alias("sensors")))


# --- Catalog history (slowly changing dimension) ------------------------------------

def fetch_presence(catalog: DataFrame) -> DataFrame:
    """Sensors present at each fetch: (fetched_at, station_id, sensor_id, name).

    A sensor listed twice in one entry takes the name of its first position.
    """
    rows = parsed_entries(catalog.dropDuplicates(["fetched_at", "station_key", "entry"]))
    listed = rows.select("fetched_at", "station_id",
                         F.posexplode("sensores").alias("position", "sensor_id"), "nombres")
    return (listed.groupBy("fetched_at", "station_id", "sensor_id")
            .agg(F.min_by(F.get(F.col("nombres"), F.col("position")), F.col("position"))
                 .alias("name")))


def sensor_catalog_history(catalog: DataFrame) -> DataFrame:
    """Validity intervals of every catalog sensor across all fetches.

    A run is a maximal stretch of consecutive fetches in which the sensor is
    listed with the same name (NULL equals NULL). ``valid_to`` is the first
    later fetch where it is absent or renamed, NULL while the run is current.
    """
    fetches = catalog.select("fetched_at").distinct()
    # Fetches are few (one per catalog download), so numbering them globally is cheap.
    fetches = fetches.withColumn("fetch_no", F.row_number().over(Window.orderBy("fetched_at")))
    presence = fetch_presence(catalog).join(F.broadcast(fetches), "fetched_at")
    w = Window.partitionBy("station_id", "sensor_id").orderBy("fetch_no")
    prev_no = F.lag("fetch_no").over(w)
    prev_name = F.lag("name").over(w)
    starts = (prev_no.isNull() | (prev_no != F.col("fetch_no") - 1)
              | ~prev_name.eqNullSafe(F.col("name")))
    runs = (presence.withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(w))
            .groupBy("station_id", "sensor_id", "run")
            .agg(F.min("fetched_at").alias("valid_from"), F.max("fetch_no").alias("last_no"),
                 F.first("name").alias("name")))
    closing = fetches.select((F.col("fetch_no") - 1).alias("last_no"),
                             F.col("fetched_at").alias("valid_to"))
    out = runs.join(F.broadcast(closing), "last_no", "left")
    return out.select("station_id", "sensor_id", "valid_from", "name", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def merge_catalog_fetch(history: DataFrame, fetch: DataFrame,
                        fetched_at: datetime.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge one new fetch into a stored history.

    ``fetch`` holds the new fetch's catalog rows (one ``fetched_at``, read
    from the rows when not given). Returns ``(closed, current)``: the current
    rows the fetch closes (to append to the closed history) and the new set of
    current rows (to replace the current part). Rows closed earlier are never
    rewritten.
    """
    if fetched_at is None:
        fetched_at = fetch.agg(F.max("fetched_at")).first()[0]
    stamp = ntz_literal(fetched_at)
    present = fetch_presence(fetch).drop("fetched_at")
    current = history.where(F.col("is_current"))
    key = ["station_id", "sensor_id"]
    same = (current.alias("c").join(present.alias("p"),
            (F.col("c.station_id") == F.col("p.station_id"))
            & (F.col("c.sensor_id") == F.col("p.sensor_id"))
            & F.col("c.name").eqNullSafe(F.col("p.name")), "left_semi"))
    cols = ["station_id", "sensor_id", "valid_from", "name", "valid_to", "is_current"]
    closed = (current.join(same.select(*key, "valid_from"), [*key, "valid_from"], "left_anti")
              .withColumns({"valid_to": stamp, "is_current": F.lit(False)}))
    opened = (present.alias("p").join(same.alias("c"),
              (F.col("c.station_id") == F.col("p.station_id"))
              & (F.col("c.sensor_id") == F.col("p.sensor_id")), "left_anti")
              .select("station_id", "sensor_id", stamp.alias("valid_from"), "name",
                      F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                      F.lit(True).alias("is_current")))
    return closed.select(*cols), same.select(*cols).unionByName(opened.select(*cols))
