"""Unsupervised anomaly detection for sale prices.

Each price is compared with three baselines: the station's own visits around that day, the station's
other fuels that day, and the other stations in its city that week. The model is the empirical
distribution of the deviations from each baseline, and a price's score is the sum of its negative
log tail probabilities (based on Li et al., "ECOD", TKDE 2022). No single baseline can dominate, so
a price ranks high only if the baselines agree. This avoids flagging a consistently expensive
station or a valid price next to a mistyped one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import array_median
from forecourt.observations import filter_priced, read_observations
from forecourt.operators.quantiles import distributed_median, histogram, add_median
from forecourt.operators.skew import Lookup, find_skewed_keys, null_safe_join
from forecourt.operators.windows import add_running_total
from forecourt.schema import SERIES_KEYS, VISIT_KEYS
from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import make_scratch_path, spill

_BUCKETS_PER_SCORE_UNIT = 1_000
_BASELINES = ("history", "fuels", "neighbours")
DEVIATION_COLUMNS = tuple(f"{name}_deviation" for name in _BASELINES)

_PRICE_POINT_KEYS = (*VISIT_KEYS, "state", "city", "sale_price")
_CITY_WEEK_KEYS = ("state", "city", "week_start")
_MARKET_KEYS = (*_CITY_WEEK_KEYS, "product")
_NEARBY_VISITS = 4
_MIN_NEIGHBOUR_ROWS = 3
# Deviations use log-scale bins, each 5% wider than the previous one. The last is an overflow bin.
_BINS = 200
_BINS_PER_LOG_UNIT = 20
_MIN_DEVIATION = 0.001
# The mean negative log tail probability, used as the default when a deviation is null.
_NEUTRAL_SURPRISAL = 1.0


def _build_price_points(observations: DataFrame) -> DataFrame:
    """Return each visit's distinct prices with `row_count` and the market median, `city_price`.

    Non-skewed city-weeks are counted and sorted after one shuffle. Skewed ones stay distributed.
    """

    def select_city_price(points: DataFrame) -> DataFrame:
        median = F.when(F.col("key_rows") >= _MIN_NEIGHBOUR_ROWS, F.col("median"))
        return points.select(
            *_PRICE_POINT_KEYS, "row_count", median.alias("city_price")
        )

    def process_non_skewed(df: DataFrame) -> DataFrame:
        points = histogram(
            df.repartition(*_CITY_WEEK_KEYS), *_PRICE_POINT_KEYS, "week_start"
        )
        return select_city_price(add_median(points, _MARKET_KEYS, "sale_price"))

    df = filter_priced(observations, "station_id").select(
        *_PRICE_POINT_KEYS, period_start("week")
    )
    hot_keys = find_skewed_keys(df, _CITY_WEEK_KEYS)
    if hot_keys is None:
        return process_non_skewed(df)
    skewed, others = (
        null_safe_join(df, hot_keys, _CITY_WEEK_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    points = spill(histogram(skewed, *_PRICE_POINT_KEYS, "week_start"))
    medians = distributed_median(points, _MARKET_KEYS, "sale_price")
    market_lookup = Lookup(
        medians.withColumnRenamed("row_count", "key_rows"), _MARKET_KEYS
    )
    return process_non_skewed(others).unionByName(
        select_city_price(market_lookup.attach(points))
    )


def _add_expected_prices(visits: DataFrame, national_lookup: Lookup) -> DataFrame:
    """Add each visit's expected log prices, based on its station's `history` and other `fuels`."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    nearby_premiums = F.concat(
        F.collect_list("premium").over(series_window.rowsBetween(-_NEARBY_VISITS, -1)),
        F.collect_list("premium").over(series_window.rowsBetween(1, _NEARBY_VISITS)),
    )
    station_day_window = Window.partitionBy("station_id", "collected_on")
    other_fuel_premiums = F.filter(
        "fuels", lambda fuel: fuel["product"] != F.col("product")
    )["premium"]
    # The premium is the log price minus the national log price, making weeks and fuels comparable.
    return (
        national_lookup.attach(visits.select("*", period_start("week")))
        .withColumn("premium", F.col("log_price") - F.col("country"))
        .withColumn("nearby", nearby_premiums)
        .withColumn(
            "fuels",
            F.collect_list(F.struct("product", "premium")).over(station_day_window),
        )
        .select(
            *visits.columns,
            (F.col("country") + array_median(F.col("nearby"))).alias("history"),
            (F.col("country") + array_median(other_fuel_premiums)).alias("fuels"),
        )
    )


def _add_station_baselines(points: DataFrame, national_lookup: Lookup) -> DataFrame:
    """Add each visit's expected log prices to its price points.

    For non-skewed stations, points are collected into an array per visit and shuffled once. For
    skewed stations, points stay distributed and only the visits, at most one per product and day,
    are shuffled to a single task.
    """
    log_price = F.avg(F.log("sale_price")).alias("log_price")
    station_keys = ["station_id"]

    def process_non_skewed(df: DataFrame) -> DataFrame:
        points_array = F.collect_list(F.struct(*df.drop(*VISIT_KEYS).columns)).alias(
            "points"
        )
        visits = (
            df.repartition(*station_keys)
            .groupBy(*VISIT_KEYS)
            .agg(log_price, points_array)
        )
        return (
            _add_expected_prices(visits, national_lookup)
            .select("*", F.inline("points"))
            .drop("points")
        )

    hot_keys = find_skewed_keys(points, station_keys)
    if hot_keys is None:
        return process_non_skewed(points)
    skewed, others = (
        null_safe_join(points, hot_keys, station_keys, how)
        for how in ("left_semi", "left_anti")
    )
    visits = Lookup(
        _add_expected_prices(
            skewed.groupBy(*VISIT_KEYS).agg(log_price), national_lookup
        ),
        VISIT_KEYS,
    )
    return process_non_skewed(others).unionByName(visits.attach(skewed))


def compute_price_deviations(observations: DataFrame) -> DataFrame:
    """Return each visit's distinct prices with `row_count` and the log-scale `DEVIATION_COLUMNS`."""
    points = spill(_build_price_points(observations))
    week_keys = ["product", "week_start"]
    price_groups = points.groupBy("product", period_start("week"), "sale_price")
    counts = price_groups.agg(F.sum("row_count").alias("row_count"))
    national_medians = distributed_median(counts, week_keys, "sale_price")
    national_lookup = Lookup(
        national_medians.select(*week_keys, F.log("median").alias("country")), week_keys
    )
    baselines = _add_station_baselines(points, national_lookup).withColumn(
        "neighbours", F.log("city_price")
    )
    deviations = {
        f"{name}_deviation": F.log("sale_price") - F.col(name) for name in _BASELINES
    }
    return baselines.withColumns(deviations).select(
        *_PRICE_POINT_KEYS, "row_count", *DEVIATION_COLUMNS
    )


def _bin(deviation: Column) -> Column:
    bin_index = F.floor(F.log1p(F.abs(deviation) / _MIN_DEVIATION) * _BINS_PER_LOG_UNIT)
    return F.when(bin_index >= _BINS, _BINS - 1).otherwise(bin_index).cast("int")


def fit_tail_distributions(deviations: DataFrame) -> DataFrame:
    """Compute the negative log upper-tail probability (`surprise`) per `view` and `bin`."""
    unpivoted = deviations.unpivot(
        [], list(DEVIATION_COLUMNS), "view", "deviation"
    ).dropna()
    bin_counts = histogram(unpivoted, "view", _bin(F.col("deviation")).alias("bin"))
    window = Window.partitionBy("view")
    tail_prob = F.sum("row_count").over(window.orderBy(F.desc("bin"))) / F.sum(
        "row_count"
    ).over(window)
    return bin_counts.select("view", "bin", (-F.log(tail_prob)).alias("surprise"))


def rank_anomalies(deviations: DataFrame, tail_distributions: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `review_rank`. Rank 1 is the most anomalous, and ties share a rank."""
    surprisals_by_column = {column: [0.0] * _BINS for column in DEVIATION_COLUMNS}
    for column, bin_index, surprisal in sorted(
        tail_distributions.take(len(DEVIATION_COLUMNS) * _BINS)
    ):
        surprisals_by_column[column][bin_index:] = [surprisal] * (_BINS - bin_index)
    score = sum(
        F.coalesce(
            F.get(F.lit(surprisals), _bin(F.col(column))), F.lit(_NEUTRAL_SURPRISAL)
        )
        for column, surprisals in surprisals_by_column.items()
    )
    bins = {
        f"_{column}_bin": F.coalesce(_bin(F.col(column)), F.lit(_BINS))
        for column in DEVIATION_COLUMNS
    }
    scored = deviations.withColumns({"anomaly_score": score, **bins})
    counts = spill(histogram(scored, *bins, "anomaly_score"))
    row_count = F.col("row_count")
    bucket = F.floor(F.col("anomaly_score") * _BUCKETS_PER_SCORE_UNIT)
    rank = F.col("key_total") - F.col("total_before") - row_count + 1
    *join_keys, map_key = bins
    # The score depends only on the three bins, so this table's size is bounded regardless of input.
    ranks = (
        add_running_total(counts, [], ["anomaly_score"], row_count, bucket)
        .withColumn("rank", F.min(rank).over(Window.partitionBy("anomaly_score")))
        .groupBy(*join_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(map_key, "rank"))).alias(
                "_ranks"
            )
        )
    )
    return scored.join(F.broadcast(ranks), join_keys).select(
        *deviations.columns,
        "anomaly_score",
        F.col("_ranks")[F.col(map_key)].alias("review_rank"),
    )


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed price with its anomaly score and review rank."""
    deviations = spill(compute_price_deviations(read_observations(spark, data_dir)))
    model = write_snapshot(
        fit_tail_distributions(deviations), make_scratch_path(spark, "anomaly-model")
    )
    return rank_anomalies(deviations, model)
