"""Station segmentation by price level, price change frequency and diesel share."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.models.fitting import assemble_features
from forecourt.observations import daily_prices, read_observations
from forecourt.operators.skew import Lookup
from forecourt.schema import DIESELS, SERIES_KEYS
from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import checkpoint, make_scratch_path, spill

SEGMENT_FEATURES = ("price_level", "change_rate", "diesel_share")

# k-means converges to a local optimum, so run it once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# k-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def station_traits(observations: DataFrame, min_transitions: int = 20) -> DataFrame:
    """Compute `SEGMENT_FEATURES` for stations with at least `min_transitions` consecutive price pairs.

    Each station's median uses daily prices, which limits its input to one row per product and day.
    """
    daily_df = spill(daily_prices(observations)).select("*", period_start("week"))
    market_prices = daily_df.groupBy("product", "week_start").agg(
        F.avg("sale_price").alias("market_price")
    )
    prev_price = F.lag("sale_price").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    )
    return (
        Lookup(market_prices, ["product", "week_start"])
        .attach(daily_df)
        .repartition("station_id")
        .withColumn("changed", F.col("sale_price") != prev_price)
        .groupBy("station_id")
        .agg(
            F.median(F.col("sale_price") / F.col("market_price")).alias("price_level"),
            F.avg(F.col("changed").cast("int")).alias("change_rate"),
            F.avg(F.col("product").isin(*DIESELS).cast("int")).alias("diesel_share"),
            F.count("changed").alias("steps"),
        )
        .filter(F.col("steps") >= min_transitions)
        .drop("steps")
    )


def _cluster(df: DataFrame, num_segments: int) -> tuple[DataFrame, list[list[float]]]:
    """Run k-means and return the rows labelled with their `segment`, along with the centroids."""
    distinct_rows = df.select("features").distinct().take(2)
    if len(distinct_rows) < 2:
        return df.withColumn("segment", F.lit(0)), [
            row.features.tolist() for row in distinct_rows
        ]
    estimator = KMeans(
        k=num_segments, tol=_CONVERGENCE_TOLERANCE, predictionCol="segment"
    )
    models = [estimator.setSeed(seed).fit(df) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(df), [
        centroid.tolist() for centroid in best_model.clusterCenters()
    ]


def segment_stations(
    features: DataFrame, folder: str, num_segments: int = 4
) -> DataFrame:
    """Cluster stations on standardised features, and save `scaling` and `centres` to `folder`."""
    features = checkpoint(features)
    scaling_stats = (
        features.unpivot([], list(SEGMENT_FEATURES), "trait", "value")
        .groupBy("trait")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    )
    scaling_rows = write_snapshot(scaling_stats, f"{folder}/scaling").take(
        len(SEGMENT_FEATURES)
    )
    z_scores = {
        name: (F.col(name) - mean) / (stddev or 1)
        for name, mean, stddev in scaling_rows
    }
    scaled = {
        f"scaled_{name}": z_scores.get(name, F.col(name)) for name in SEGMENT_FEATURES
    }

    labelled, centroids = _cluster(
        assemble_features(features.withColumns(scaled), list(scaled)), num_segments
    )
    schema = ", ".join(["segment INT", *(f"{name} DOUBLE" for name in scaled)])
    rows = [(segment_id, *centroid) for segment_id, centroid in enumerate(centroids)]
    write_snapshot(
        features.sparkSession.createDataFrame(rows, schema), f"{folder}/centres"
    )
    return labelled.select(*features.columns, "segment")


def station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regularly visited station with its features, assigned to one of four segments."""
    features = station_traits(read_observations(spark, data_dir))
    return segment_stations(features, make_scratch_path(spark, "segments"))
