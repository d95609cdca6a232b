"""Jobs over the vehicle registry, its change stream and the accounts table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE
from fleetlake.operators import  reconcile
from fleetlake.operators.curate import validate_feed
from fleetlake.plans.common import MESSAGES, curated, read_table
from fleetlake.session import new_work_dir, prepare_session
from fleetlake.sinks.lake import read_text_file, write_text_file
from fleetlake.sources.messages import read_topic, stream_table, table_source

DEVICE_KEY = "device_key"
TABLE_PARTS = 16
DEVICE_COLUMNS = ["device_id", "vehicle_type", "make", "model", "model_year", "fuel_type",
                  "owner_id", "registered_at", "updated_at"]
HISTORY_COLUMNS = ["device_id", "vehicle_type", "make", "model", "model_year", "fuel_type", "owner_id"]


# The saved mark the registry copy resumes from.
DEVICES_LAST_MARK = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


DOCUMENT_FIELDS = ["deviceId", "type", "status", "description", "timestamp"]
