"""Id dictionaries and re-encoding of trips, points of interest and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import dictionaries as dic
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written


def location_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.location_dictionary(tables.trips(spark, data_dir), tables.requests(spark, data_dir))


def order_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.order_id_dictionary(tables.trips(spark, data_dir))


def member_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.member_dictionary(tables.trips(spark, data_dir))


def driver_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.driver_dictionary(tables.trips(spark, data_dir))


def encode_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.encode_poi(tables.poi(spark, data_dir), location_dictionary(spark, data_dir), tables.POI_COUNTS)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return dic.encode_requests(tables.requests(spark, data_dir), location_dictionary(spark, data_dir))


def prepare_encoded_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the four dictionaries, then write trips, points of interest and requests
    re-encoded with them. Returns the encoded trips.

    Dictionaries are written first and read back, so each later join sees the true size of its
    dictionary: a small one is broadcast by Spark's own size check, a fact-sized one (order ids)
    is shuffled."""
    out = out_dir or new_work_dir(spark, "prepare_encoded_trips")
    trips = tables.raw_trips(spark, data_dir)
    requests = tables.requests(spark, data_dir)
    locations = written(spark, dic.location_dictionary(trips, requests), f"{out}/dict_location")
    order_ids = written(spark, dic.order_id_dictionary(trips), f"{out}/dict_order_id")
    members = written(spark, dic.member_dictionary(trips), f"{out}/dict_member")
    drivers = written(spark, dic.driver_dictionary(trips), f"{out}/dict_driver")
    written(spark, dic.encode_poi(tables.poi(spark, data_dir), locations, tables.POI_COUNTS), f"{out}/poi_encoded")
    written(spark, dic.encode_requests(requests, locations), f"{out}/requests_encoded")
    return written(
        spark, dic.encode_trips(trips, locations, order_ids, members, drivers), f"{out}/trips_encoded", ["create_date"]
    )


def differing_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that ``a`` and ``b`` do not hold equally often, with ``surplus``: how many more ``a`` has."""
    both = a.withColumn("surplus", F.lit(1)).union(b.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def encoded_trips_decode_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips encoded, written and decoded again from the written tables alone. Raises an error if they
    differ from the raw rows, so that no encoding that loses anything goes on unseen."""
    out = out_dir or new_work_dir(spark, "encoded_trips_decode_roundtrip")
    encoded = prepare_encoded_trips(spark, data_dir, out)
    codes = {name: spark.read.parquet(f"{out}/dict_{name}") for name in ("location", "order_id", "member", "driver")}
    raw = tables.raw_trips(spark, data_dir)
    decoded = written(spark, dic.decode_trips(encoded, *codes.values()).select(raw.columns), f"{out}/trips_decoded")
    wrong = differing_rows(decoded, raw).take(3)
    if wrong:
        raise ValueError(f"decoded trips differ from the raw rows, for example {wrong}")
    return decoded
