"""The landing stage for streaming jobs whose results depend on the order of the updates.

Files can arrive out of order, so a micro-batch cannot be processed in isolation. This stage only
deduplicates usable updates and appends them to a table partitioned by month. Downstream steps then
process that table in chronological order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.dates import month_index, utc_date
from shelfscope.model import ClusterModel
from shelfscope.operators.migrations import filter_usable_updates
from shelfscope.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    read_appended_table,
    bind_model,
    deduplicate_by_id,
)

_UPDATE_FIELDS = (
    "update_id bigint, appid bigint, changed_at timestamp, received_at timestamp"
)


def start_landing(
    updates: DataFrame,
    model: ClusterModel,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append updates that the model can score to a table partitioned by UTC receipt ``month``."""
    bind_model(updates.sparkSession, folder, model)
    usable = filter_usable_updates(updates, model, "appid", "changed_at", "received_at")
    columns = {name: F.col(name).cast("double") for name in model.features}
    columns["month"] = month_index(utc_date(F.col("received_at")))
    deduped = deduplicate_by_id(usable, "update_id").withColumns(columns)
    return append_to_table(deduped, folder, trigger, partition_by=["month"])


def read_landed_updates(
    spark: SparkSession, folder: str, model: ClusterModel
) -> DataFrame:
    """Read a snapshot of the landing table. Later batches do not change the returned DataFrame."""
    feature_ddl = ", ".join(f"`{name}` double" for name in model.features)
    return read_appended_table(
        spark, folder, f"{_UPDATE_FIELDS}, {feature_ddl}, month int"
    )
