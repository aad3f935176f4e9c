"""Dashboard queries: weekly prices, station counts and brand shares."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import percent
from forecourt.functions.text import column_label
from forecourt.observations import get_current_stations, read_observations
from forecourt.operators.columns import (
    get_distinct_values,
    add_pushdown_barrier,
    filter_in,
    filter_not_null,
)
from forecourt.sinks.parquet import write_snapshot
from forecourt.sources.tables import read_table
from forecourt.workspace import checkpoint, make_scratch_path

# The dashboard's default filters, and the brands in its per-state comparison.
DEFAULT_PRODUCTS = ("DIESEL", "DIESEL S10", "GASOLINA", "GASOLINA ADITIVADA")
DEFAULT_BRANDS = (
    "BRANCA",
    "IPIRANGA",
    "RAIZEN",
    "VIBRA ENERGIA",
    "PETROBRAS DISTRIBUIDORA S.A.",
)
COMPARED_BRANDS = ("RAIZEN", "BRANCA", "VIBRA")

_POINT_TYPES = {
    "period_start": "date",
    "state": "string",
    "label": "string",
    "amount": "double",
    "share_pct": "double",
}


def _filter_selected(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    return df if values is None else filter_in(df, column, values)


def weekly_means(
    observations: DataFrame, products: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mean sale price per week and selected product. None selects all products."""
    grouped = _filter_selected(observations, "product", products).groupBy(
        period_start("week"), "product"
    )
    return grouped.agg(F.avg("sale_price").alias("avg_price"))


def yearly_counts(
    observations: DataFrame, brands: Sequence[str] | None = None
) -> DataFrame:
    """Count distinct stations per year and selected brand. Rebrands count under both brands."""
    grouped = _filter_selected(observations, "brand", brands).groupBy(
        period_start("year"), "brand"
    )
    return grouped.agg(F.count_distinct("station_id").alias("stations"))


def get_latest_points(
    series: DataFrame, label_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return each label's latest data point with a non-null period and value."""
    grouped = filter_not_null(
        add_pushdown_barrier(series, period_col), period_col, value_col
    ).groupBy(label_col)
    return grouped.agg(
        F.max(period_col).alias(period_col),
        F.max_by(value_col, period_col).alias(value_col),
    )


def state_counts(stations: DataFrame) -> DataFrame:
    """Count non-null station IDs per state. Expects one row per station."""
    return stations.groupBy("state").agg(F.count("station_id").alias("stations"))


def brand_counts(stations: DataFrame, brands: Sequence[str] | None = None) -> DataFrame:
    """Count non-null station IDs per selected brand. Expects one row per station."""
    by_brand = _filter_selected(stations, "brand", brands).groupBy("brand")
    return by_brand.agg(F.count("station_id").alias("stations"))


def _share_within(*partition_keys: str) -> Column:
    return percent(
        F.col("stations"), F.sum("stations").over(Window.partitionBy(*partition_keys))
    )


def brand_shares(stations: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Add each brand's share of the selection to `brand_counts`. The window has a row per brand."""
    return brand_counts(stations, brands).withColumn("share_pct", _share_within())


def brand_matrix(
    stations: DataFrame, brands: Sequence[str] = COMPARED_BRANDS
) -> DataFrame:
    """Pivot to one row per state, with each brand's station count and percentage among `brands`."""
    has_station_id = F.col("station_id").isNotNull()
    counts = {
        column_label(b): F.count_if(has_station_id & (F.col("brand") == b))
        for b in brands
    }
    total = sum(map(F.col, counts))
    return (
        stations.groupBy("state")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns({f"{name}_pct": percent(F.col(name), total) for name in counts})
    )


def brand_cells(
    stations: DataFrame, brands: Sequence[str] = COMPARED_BRANDS
) -> DataFrame:
    """Unpivot `brand_matrix` to one row per state and brand, including zero counts."""
    cells = [
        F.struct(
            F.lit(brand).alias("brand"),
            F.col(column_label(brand)).alias("stations"),
            F.col(f"{column_label(brand)}_pct").alias("share_pct"),
        )
        for brand in brands
    ]
    return brand_matrix(stations, brands).select("state", F.inline(F.array(*cells)))


def selector_choices(observations: DataFrame) -> DataFrame:
    """Return the distinct products and brands, including null."""
    return get_distinct_values(observations, "product", "brand").toDF(
        "selector", "choice"
    )


def _summarize_observations(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate the observations in one scan into two summaries that yield the same panels.

    The first has the mean price per product and week. The second has the latest observation date
    per station, brand, state and year.
    """
    weekly_keys = ["product", "week_start"]
    station_keys = ["station_id", "brand", "state", "year_start"]
    summary = checkpoint(
        observations.select("*", period_start("week"), period_start("year"))
        .groupingSets([weekly_keys, station_keys], *weekly_keys, *station_keys)
        .agg(
            (F.grouping("product") == 0).alias("is_weekly"),
            F.max("collected_on").alias("collected_on"),
            F.avg("sale_price").alias("sale_price"),
        )
    )
    return summary.filter("is_weekly"), summary.filter("NOT is_weekly")


def _points(panel: str, rows: DataFrame, **column_map: str) -> DataFrame:
    """Conform `rows` to the shared panel schema; `column_map` maps target to source columns."""
    return rows.select(
        F.lit(panel).alias("panel"),
        *(
            (F.col(column_map[name]) if name in column_map else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _POINT_TYPES.items()
        ),
    )


def refresh_serving_tables(
    observations: DataFrame,
    folder: str,
    products: Sequence[str] = DEFAULT_PRODUCTS,
    brands: Sequence[str] = DEFAULT_BRANDS,
) -> DataFrame:
    """Overwrite the `panels` and `selectors` serving tables from one scan and return `panels`."""
    price_summary, station_summary = _summarize_observations(observations)
    weekly = weekly_means(price_summary, products)
    yearly = yearly_counts(station_summary, brands)
    latest_weekly = get_latest_points(weekly, "product", "week_start", "avg_price")
    latest_yearly = get_latest_points(yearly, "brand", "year_start", "stations")
    stations = get_current_stations(station_summary, through="state")

    price_columns = {
        "period_start": "week_start",
        "label": "product",
        "amount": "avg_price",
    }
    count_columns = {"label": "brand", "amount": "stations"}
    share_columns = {**count_columns, "share_pct": "share_pct"}
    panels = [
        _points("weekly_avg_price", weekly, **price_columns),
        _points("latest_weekly_price", latest_weekly, **price_columns),
        _points(
            "yearly_stations_by_brand",
            yearly,
            period_start="year_start",
            **count_columns,
        ),
        _points(
            "latest_yearly_stations",
            latest_yearly,
            period_start="year_start",
            **count_columns,
        ),
        _points(
            "stations_by_state",
            state_counts(stations),
            state="state",
            amount="stations",
        ),
        _points("brand_share", brand_shares(stations, brands), **share_columns),
        _points(
            "state_brand_matrix", brand_cells(stations), state="state", **share_columns
        ),
    ]
    choices = get_distinct_values(price_summary, "product").union(
        get_distinct_values(station_summary, "brand")
    )
    write_snapshot(choices.toDF("selector", "choice"), f"{folder}/selectors")
    return write_snapshot(
        reduce(DataFrame.union, panels).hint("rebalance"), f"{folder}/panels"
    )


def build_view_panels(observations: DataFrame, views: DataFrame) -> DataFrame:
    """Build the latest-price and brand-share panels for every saved view.

    Aggregates are computed once for all products and brands, then joined to each view's selection.
    """

    def explode_selection(array_col: str, alias: str) -> DataFrame:
        return views.select(
            "view_id", F.explode(F.array_distinct(array_col)).alias(alias)
        )

    def build_panel(
        name: str, rows: DataFrame, label_col: str, amount: Column
    ) -> DataFrame:
        projected = rows.select("view_id", F.lit(name), label_col, amount)
        return projected.toDF("view_id", "panel", "label", "amount")

    prices = get_latest_points(
        weekly_means(observations), "product", "week_start", "avg_price"
    )
    counts = brand_counts(get_current_stations(observations, through="brand"))
    view_prices = explode_selection("products", "product").join(prices, "product")
    view_counts = explode_selection("brands", "brand").join(counts, "brand")
    return build_panel(
        "latest_weekly_price", view_prices, "product", F.col("avg_price")
    ).union(build_panel("brand_share", view_counts, "brand", _share_within("view_id")))


def _read_current_stations(
    spark: SparkSession, data_dir: str, through: str
) -> DataFrame:
    return get_current_stations(read_observations(spark, data_dir), through)


def weekly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean sale price of each default product, ordered by week."""
    weekly = weekly_means(read_observations(spark, data_dir), DEFAULT_PRODUCTS)
    return weekly.orderBy("week_start", "product")


def latest_weekly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available weekly mean price of each default product."""
    weekly = weekly_means(read_observations(spark, data_dir), DEFAULT_PRODUCTS)
    return get_latest_points(weekly, "product", "week_start", "avg_price")


def yearly_stations_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations observed under each default brand, ordered by year."""
    yearly = yearly_counts(read_observations(spark, data_dir), DEFAULT_BRANDS)
    return yearly.orderBy("year_start", "brand")


def latest_yearly_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default brand's station count for its latest observed year."""
    yearly = yearly_counts(read_observations(spark, data_dir), DEFAULT_BRANDS)
    return get_latest_points(yearly, "brand", "year_start", "stations")


def stations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per state, based on their current address."""
    return state_counts(_read_current_stations(spark, data_dir, "state"))


def stations_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current stations per default brand."""
    return brand_counts(
        _read_current_stations(spark, data_dir, "brand"), DEFAULT_BRANDS
    )


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default brand's current station count and its share among those brands."""
    return brand_shares(
        _read_current_stations(spark, data_dir, "brand"), DEFAULT_BRANDS
    )


def state_brand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compared brands' current station counts and shares per state, in wide format."""
    return brand_matrix(_read_current_stations(spark, data_dir, "state"))


def state_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compared brands' shares per state, in long format for a stacked chart."""
    return brand_cells(_read_current_stations(spark, data_dir, "state"))


def selector_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and brands available in the dashboard's selectors."""
    return selector_choices(read_table(spark, data_dir, "survey_rows"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels and both selectors from a consistent snapshot of the data."""
    return refresh_serving_tables(
        read_observations(spark, data_dir), make_scratch_path(spark, "dashboard")
    )


def saved_view_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-price and brand-share panels for all saved views at once."""
    views = read_table(spark, data_dir, "dashboard_views")
    return build_view_panels(read_observations(spark, data_dir), views)
