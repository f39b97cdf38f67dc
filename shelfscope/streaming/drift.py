"""Online k-means over the stream of updates, with one step per calendar month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.model import ClusterFit, ClusterModel
from shelfscope.operators.centres import centre_schema_ddl
from shelfscope.operators.weighted import WEIGHT_COL, GroupedPoints
from shelfscope.sources.models import DEFAULT_MODEL, load_preset_model
from shelfscope.sources.small import collect_bounded, create_local_dataframe
from shelfscope.sources.tables import stream_table
from shelfscope.streaming.landing import read_landed_updates, start_landing
from shelfscope.streaming.running import get_valid_steps, get_stream_store
from shelfscope.workspace import resolve_job_folder

_MAX_MONTHS = 12 * 9_999


def update_centres_by_month(
    spark: SparkSession, start: ClusterModel, folder: str
) -> ClusterFit:
    """Incrementally update the centres of the ``start`` model from a folder's landed updates.

    Updates received in a UTC month are assigned to the nearest centre as of the start of the month.
    Each centre then becomes the mean of all updates ever assigned to it. Every step is saved, with
    the centres as the store's model, and processing resumes at the earliest month with new updates.
    Safe to call while the landing stream is running.
    """
    store = get_stream_store(spark, folder)
    landed = read_landed_updates(spark, folder, start)
    month_counts = dict(
        collect_bounded(landed.groupBy("month").count(), _MAX_MONTHS, "months")
    )
    steps = get_valid_steps(
        store, lambda cutoff: sum(month_counts[m] for m in month_counts if m <= cutoff)
    )
    fit = ClusterFit.from_dict(steps[-1]["fit"]) if steps else ClusterFit(start, {})
    for month in sorted(month_counts)[len(steps) :]:
        model = fit.moved()
        points = landed.filter(F.col("month") == month).withColumn(WEIGHT_COL, F.lit(1))
        month_fits = GroupedPoints(points, "month", start.features, start.k).measure(
            {month: model}
        )
        totals = {
            centre_no: prior + month_fits[month].totals[centre_no]
            for centre_no, prior in fit.totals.items()
        }
        fit = ClusterFit(model, totals)
        steps.append({"mark": month, "rows": fit.rows, "fit": fit.to_dict()})
        store.save_notes(steps=steps, model=fit.moved().to_dict())
    return fit


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Incrementally train a preset model on the available updates, avoiding a full refit.

    Returns one row per centre, with the number of updates assigned to it. Files may arrive in any
    order.
    """
    folder = resolve_job_folder(spark, "stream_kmeans", output_dir)
    initial_model = load_preset_model(spark, data_dir, model_name)
    start_landing(
        stream_table(spark, data_dir, "game_updates"), initial_model, folder
    ).awaitTermination()
    fit = update_centres_by_month(spark, initial_model, folder)
    rows = [
        (centre_no, fit.totals[centre_no].members, *centre)
        for centre_no, centre in fit.moved().centres.items()
    ]
    schema = (
        f"centre_no int, members bigint, {centre_schema_ddl(initial_model.features)}"
    )
    return create_local_dataframe(spark, rows, schema)
