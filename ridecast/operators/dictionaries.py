"""Dense integer codes for raw text keys, and the encoders that swap keys for codes.

Codes run over exactly 0..n-1, in the order in which values first appear in the trips: by the hour of their first
row, and by a hash within that hour. A global ``row_number`` would put every value in one task, so codes are
assigned in two levels: a small table of counts per bucket, an hour or a hash range, gives each bucket its first
code, and values are ranked within their bucket. New rows only add codes: :func:`extended` keeps those that exist.
Null is a value like any other and gets a code of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.sources.tables import DATE, END, HOUR, START

DEFAULT_BUCKETS = 1 << 16


def first_hour(df: DataFrame) -> Column:
    """Hours since 1970 of a row's date and hour, null where the table has none."""
    if DATE not in df.columns or HOUR not in df.columns:
        return F.lit(None).cast("long")
    return F.unix_date(DATE).cast("long") * 24 + F.col(HOUR)


def dense_index(
    df: DataFrame, order: list[str], out: str, partition: list[str] | None = None, buckets: int = DEFAULT_BUCKETS, after: str | None = None
) -> DataFrame:
    """Adds ``out``: a dense 0-based index of each row within its ``partition`` (whole table if
    none), in an order fixed by the column ``after`` if given, then by a hash of the ``order`` columns and by
    their values.

    Rows should be distinct on ``partition + order`` for the index to be a ranking of values."""
    partition = partition or []
    hashed = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets))
    keyed = df.withColumn("_bucket", F.struct(F.col(after) if after else F.lit(0), F.pmod(hashed, F.lit(8)) if after else hashed))
    counts = keyed.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (
        Window.partitionBy(*partition)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*partition, "_bucket", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(*partition, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = keyed.withColumn("_rank", F.row_number().over(w_in))
    return (
        ranked.join(offsets, [*partition, "_bucket"], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_rank") - 1).cast("long"))
        .drop("_bucket", "_offset", "_rank")
    )


def _first_seen(values: DataFrame, value_col: str) -> DataFrame:
    """Each value once, with the hour it first appears in ``_hour`` (after all others if it has none)."""
    hour = F.col("_hour") if "_hour" in values.columns else first_hour(values)
    seen = values.select(value_col, hour.alias("_hour")).groupBy(value_col)
    return seen.agg(F.coalesce(F.min("_hour"), F.lit((1 << 62))).alias("_hour"))


def dictionary(values: DataFrame, value_col: str, code_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(value_col, code_col)``: one row per distinct value of ``values[value_col]`` (null
    included) with a dense code 0..n-1, by first appearance where ``values`` has dates and hours."""
    return dense_index(_first_seen(values, value_col), [value_col], code_col, buckets=buckets, after="_hour").select(value_col, code_col)


def extended(codes: DataFrame, values: DataFrame) -> DataFrame:
    """A dictionary with codes for the values that it lacks, following the highest it has.

    ``codes`` has two columns, a value and its code; both keep their names, and every code its value."""
    value_col, code_col = codes.columns
    known = codes.select(F.col(value_col).alias("_known"))
    new = _first_seen(values, value_col).join(known, F.col(value_col).eqNullSafe(F.col("_known")), "left_anti")
    first = codes.agg(F.coalesce(F.max(code_col) + 1, F.lit(0))).first()[0]
    added = dense_index(new, [value_col], code_col, after="_hour").select(value_col, (F.col(code_col) + first).alias(code_col))
    return codes.unionByName(added)


def zone_values(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """All origin and destination zone keys of trips and requests, as one ``location`` column. Zones that only
    requests name appear after all others."""
    trip_zones = trips.select(F.explode(F.array(START, END)).alias("location"), first_hour(trips).alias("_hour"))
    asked = requests.select(F.explode(F.array(START, END)).alias("location"), F.lit(None).cast("long").alias("_hour"))
    return trip_zones.unionByName(asked)


def location_dictionary(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """One code space for every zone key in trips and requests (points of interest not added)."""
    return dictionary(zone_values(trips, requests), "location", "location_id")


def order_id_dictionary(trips: DataFrame) -> DataFrame:
    return dictionary(trips, "id", "id_new")


def member_dictionary(trips: DataFrame) -> DataFrame:
    return dictionary(trips, "member_id", "member_id_new")


def driver_dictionary(trips: DataFrame) -> DataFrame:
    """Driver codes; rows without a driver share one code of their own."""
    return dictionary(trips, "driver_id", "driver_id_new")


def encode_column(df: DataFrame, col: str, codes: DataFrame, value_col: str, code_col: str) -> DataFrame:
    """Replace ``df[col]`` by its code, in place and under the same name; null matches null.

    The join is a left join on the value, so no row is lost or repeated. A large dictionary is
    joined by shuffle, with adaptive skew handling for a value held by many rows."""
    d = codes.select(F.col(value_col).alias("_v"), F.col(code_col).alias("_code"))
    return (
        df.join(d, df[col].eqNullSafe(d["_v"]), "left")
        .withColumn(col, F.col("_code"))
        .drop("_v", "_code")
    )


def encode_trips(
    trips: DataFrame, locations: DataFrame, order_ids: DataFrame, members: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Trips with id, driver, member and both zones replaced by their codes.

    Zones come first: they are few, so their joins need no shuffle, and the shuffles of the others carry codes for them."""
    out = encode_column(trips, START, locations, "location", "location_id")
    out = encode_column(out, END, locations, "location", "location_id")
    out = encode_column(out, "driver_id", drivers, "driver_id", "driver_id_new")
    out = encode_column(out, "member_id", members, "member_id", "member_id_new")
    out = encode_column(out, "id", order_ids, "id", "id_new")
    return out.select(*trips.columns)


def decode_trips(
    trips: DataFrame, locations: DataFrame, order_ids: DataFrame, members: DataFrame, drivers: DataFrame
) -> DataFrame:
    """The inverse of :func:`encode_trips`: every code becomes the text, or null, that it stands for."""
    out = encode_column(trips, "id", order_ids, "id_new", "id")
    out = encode_column(out, "driver_id", drivers, "driver_id_new", "driver_id")
    out = encode_column(out, "member_id", members, "member_id_new", "member_id")
    out = encode_column(out, START, locations, "location_id", "location")
    return encode_column(out, END, locations, "location_id", "location")


def encode_poi(poi: DataFrame, locations: DataFrame, counts: list[str]) -> DataFrame:
    """Points of interest with the zone code as ``location_id`` (null for a zone outside the
    dictionary); the raw key and the text label columns are dropped."""
    d = locations.select(F.col("location").alias("_v"), "location_id")
    return poi.join(d, poi["location"] == d["_v"], "left").select("location_id", *counts)


def encode_requests(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Requests with both zone keys replaced by location codes, under the same names."""
    out = encode_column(requests, START, locations, "location", "location_id")
    out = encode_column(out, END, locations, "location", "location_id")
    return out.select(*requests.columns)
