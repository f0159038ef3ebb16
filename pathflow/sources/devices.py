"""Device profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_COLUMNS = ["device_id", "updated_at", "os_name", "os_version", "manufacturer",
                  "device_model", "app_version_name", "country_iso_code", "city",
                  "install_datetime", "tracker_name"]


def current_devices(devices: DataFrame) -> DataFrame:
    """The latest profile version of every device (greatest ``updated_at``).

    A ``max`` over a struct led by ``updated_at`` is an ordinary aggregate, so
    Spark combines it on the map side and a device with many versions never
    becomes one large group.  Versions equal in ``updated_at`` are copies.
    """
    rest = [c for c in DEVICE_COLUMNS if c != "device_id"]
    latest = (devices.groupBy("device_id")
              .agg(F.max(F.struct(*rest)).alias("v")))
    return latest.select("device_id", *[F.col("v." + c).alias(c) for c in rest])
