"""Program-level trend forecasting and segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import Period, month_index
from cardledger.models.features import filter_measurable_cards, breakage_share
from cardledger.plans.cards import is_unused
from cardledger.plans.programs import aggregate_fact_totals
from cardledger.sinks.scratch import materialize
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY

SEGMENT_FEATURES = ["mean_share", "unused_share", "spent_share"]
# Trends and forecasts within this tolerance of zero are reported as zero.
EPSILON = 1e-6


def forecast_breakage(
    program_month: DataFrame, period: Period, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each program's monthly breakage through `period` and forecast the next month.

    The sums use exact decimal arithmetic, so the result does not depend on aggregation order.
    """
    x = (month_index(F.col("month_year")) - (period.index + 1)).cast("bigint")
    y = F.col("breakage")
    monthly_totals = aggregate_fact_totals(
        program_month.filter(x < 0), PROGRAM_MONTH_KEY
    )
    n = F.count("*")
    sum_x = F.sum(x)
    sum_xx = F.sum(x * x)
    sum_y, sum_xy = F.sum(y), F.sum(x.cast("int") * y)

    def compute_coefficient(numerator: Column) -> Column:
        value = F.try_divide(numerator.cast("double"), n * sum_xx - sum_x * sum_x)
        return F.when(F.abs(value) > EPSILON, value).otherwise(0.0)

    forecasts = monthly_totals.groupBy(*PROGRAM_KEY).agg(
        n.alias("month_count"),
        compute_coefficient(n * sum_xy - sum_x * sum_y).alias("monthly_trend"),
        compute_coefficient(sum_xx * sum_y - sum_x * sum_xy).alias("forecast_breakage"),
    )
    return forecasts.filter(F.col("month_count") >= min_months)


def spending_habits(cards: DataFrame, min_cards: int = 5) -> DataFrame:
    """Compute the mean breakage share and the unused and fully spent card rates per program.

    Programs with fewer than `min_cards` measurable cards are excluded.
    """
    program_metrics = (
        filter_measurable_cards(cards)
        .filter(all_not_null(*PROGRAM_KEY))
        .groupBy(*PROGRAM_KEY)
        .agg(
            F.count("*").alias("cards"),
            F.avg(breakage_share()).alias("mean_share"),
            F.avg(is_unused().cast("int")).alias("unused_share"),
            F.avg((F.col("breakage") <= 0).cast("int")).alias("spent_share"),
        )
    )
    return program_metrics.filter(F.col("cards") >= min_cards).drop("cards")


def cluster_programs(
    program_metrics: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster programs by spending metrics with k-means. `segment_no` 1 has the lowest mean breakage share."""
    program_metrics = materialize(program_metrics, "spending-habits")
    if len(program_metrics.take(2)) < 2:
        return program_metrics.withColumn("segment_no", F.lit(1))
    features_df = VectorAssembler(
        inputCols=SEGMENT_FEATURES, outputCol="features"
    ).transform(program_metrics)
    model = KMeans(k=num_segments, seed=seed, tol=1e-3).fit(features_df)
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_no = F.array_position(F.lit(sorted_clusters), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *program_metrics.columns, segment_no.alias("segment_no")
    )
