"""Station analytics: historical counts, turnover, market concentration and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.observations import (
    filter_complete,
    get_current_stations,
    read_observations,
)
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import histogram, weighted_mode
from forecourt.operators.windows import latest_per_key, add_running_total
from forecourt.schema import UNBRANDED
from forecourt.workspace import checkpoint

# Sampling hashes are ranked in 16 ** 3 prefix buckets per state.
_TICKET_PREFIX_DIGITS = 3


def month_end_counts(observations: DataFrame) -> DataFrame:
    """Count stations by state and brand as of the end of each month with observations.

    Counts are running sums of deltas, which avoids copying stations into every later month. A
    station adds 1 to its state and brand in a month it is observed and subtracts 1 in the next
    such month.
    """
    complete_df = filter_complete(observations, "station_id", "collected_on")
    monthly_df = complete_df.withColumn("month_end", F.last_day("collected_on"))
    latest_df = latest_per_key(
        monthly_df, ["station_id", "month_end"], "collected_on", ["brand", "state"]
    )
    next_seen = F.lead("month_end").over(
        Window.partitionBy("station_id").orderBy("month_end")
    )
    deltas = latest_df.withColumn("next_seen", next_seen).select(
        "state",
        "brand",
        F.expr("stack(2, month_end, 1, next_seen, -1) AS (moved_in, change)"),
    )
    net_changes = checkpoint(
        filter_not_null(deltas, "moved_in")
        .groupBy("state", "brand", "moved_in")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("seen"),
        )
    )

    calendar = net_changes.agg(F.collect_set("moved_in")).scalar()
    group_window = Window.partitionBy("state", "brand").orderBy("moved_in")

    def is_in_effective_range(month: Column) -> Column:
        return (month >= F.col("moved_in")) & (
            F.isnull("next_move") | (month < F.col("next_move"))
        )

    return (
        net_changes.withColumn("stations", F.sum("change").over(group_window))
        .withColumn("next_move", F.lead("moved_in").over(group_window))
        .filter(F.col("stations") > 0)
        .withColumn("calendar", calendar)
        .withColumn("month_end", F.explode(F.filter("calendar", is_in_effective_range)))
        .withColumn("seen_in_month", F.expr("IF(month_end = moved_in, seen, 0)"))
        .select("month_end", "state", "brand", "stations", "seen_in_month")
    )


def quarterly_turnover(observations: DataFrame) -> DataFrame:
    """Count new, retained, returning and last-seen stations per state and quarter."""
    complete_df = filter_complete(observations, "state", "station_id", "collected_on")
    station_window = Window.partitionBy("state", "station_id").orderBy("quarter_start")
    prev_active_quarter = F.col("before")
    prev_quarter = F.add_months("quarter_start", -3)
    return (
        complete_df.select("state", "station_id", period_start("quarter"))
        .distinct()
        .withColumn("before", F.lag("quarter_start").over(station_window))
        .withColumn("after", F.lead("quarter_start").over(station_window))
        .groupBy("state", "quarter_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(prev_active_quarter.isNull()).alias("entered"),
            F.count_if(prev_active_quarter == prev_quarter).alias("stayed"),
            F.count_if(prev_active_quarter < prev_quarter).alias("returned"),
            F.count_if(F.isnull("after")).alias("last_seen"),
        )
    )


def brand_concentration(stations: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index per city. Each unbranded station is its own firm."""
    complete_df = filter_not_null(stations, "station_id", "state", "city", "brand")
    size = F.col("row_count")
    is_unbranded = F.col("brand") == UNBRANDED
    squared_sizes = F.when(is_unbranded, size).otherwise(F.pow(size, 2))
    return (
        histogram(complete_df, "state", "city", "brand")
        .groupBy("state", "city")
        .agg(
            F.sum(size).alias("stations"),
            F.sum(F.when(is_unbranded, size).otherwise(0)).alias("unbranded"),
            (100**2 * F.sum(squared_sizes) / F.pow(F.sum(size), 2)).alias("hhi"),
            weighted_mode(F.when(~is_unbranded, F.col("brand")), size).alias(
                "top_brand"
            ),
        )
    )


def draw_stations(
    stations: DataFrame, one_in: int = 10, seed: str = "audit"
) -> DataFrame:
    """Take a stratified sample of 1 / `one_in` of each state's stations, rounded up.

    Stations with the smallest SHA-256 of `<seed>|<station_id>` are selected, so the sample is
    independently verifiable. Sampling weights sum to each state's station count.
    """
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}|"), "station_id"), 256).alias("ticket")
    hashed_df = filter_not_null(stations, "station_id").select(
        "station_id", "state", sample_hash
    )
    prefix = F.substring("ticket", 1, _TICKET_PREFIX_DIGITS)
    sample_size = F.ceil(F.col("key_total") / one_in)
    return (
        add_running_total(hashed_df, ["state"], ["ticket"], F.lit(1), prefix)
        .filter(F.col("total_before") < sample_size)
        .select(
            "station_id",
            "state",
            (F.col("total_before") + 1).cast("int").alias("draw_no"),
            F.col("key_total").alias("state_stations"),
            (F.col("key_total") / sample_size).alias("weight"),
        )
    )


def stations_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts by state and brand as of each month end."""
    return month_end_counts(read_observations(spark, data_dir))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly station entries, retention, returns and exits in each state's sample."""
    return quarterly_turnover(read_observations(spark, data_dir))


def city_brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure brand concentration among each city's current stations."""
    return brand_concentration(
        get_current_stations(read_observations(spark, data_dir), through="city")
    )


def station_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of each state's stations for a field audit."""
    return draw_stations(
        get_current_stations(read_observations(spark, data_dir), through="state")
    )
