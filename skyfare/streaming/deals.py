"""Keep the deals table current as answers land.

Route state is a table of per-route, per-pull-day partials (sum, count, min,
max, best fare). A batch folds its answers into the current table and recomputes
the partials of the pull days it touched. Once the new answers are used up,
scoring reads the partials instead of the whole fare history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import sinks
from skyfare.operators import deals as deal_ops
from skyfare.operators.facts import conform_legacy
from skyfare.streaming.landing import facts_of, landing_stream, merge_batch
from skyfare.tables import read_if_present


def run_stream_deals(spark: SparkSession, landing_root: str, legacy: DataFrame, state_root: str,
                     deals_target: str, checkpoint: str, as_of, loaded_at,
                     max_files_per_trigger: int | None = None) -> None:
    """Drain newly landed answers, update route state and rewrite the deals table.

    Legacy facts are static: their day partials are computed once into their
    own table. Loaded facts' partials live in a table partitioned by pull
    date, and a batch replaces only the days it touched, also those that lost
    their last fare. The deals are scored from both tables on every run, so a new
    ``as_of`` takes effect without new answers.
    """
    current_root = f"{state_root}/current"
    legacy_root = f"{state_root}/legacy_route_days"
    loaded_root = f"{state_root}/route_days"
    if read_if_present(spark, legacy_root) is None:
        sinks.replace_table(deal_ops.route_day_partials(conform_legacy(legacy)), legacy_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days, current = merge_batch(spark, batch, landing_root, current_root, loaded_at)
        if days:
            partials = deal_ops.route_day_partials(facts_of(current))
            sinks.replace_partitions(partials, loaded_root, deal_ops.PULL, days)

    query = (landing_stream(spark, landing_root, max_files_per_trigger).writeStream
             .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

    partials = spark.read.parquet(legacy_root)
    loaded = read_if_present(spark, loaded_root)
    if loaded is not None:
        partials = partials.unionByName(loaded)
    sinks.replace_table(deal_ops.deals_from_partials(partials, as_of).select(*deal_ops.DEAL_COLUMNS), deals_target)
