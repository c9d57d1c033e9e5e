"""Approximate counts, forecasts and unsupervised scoring of traffic.

Approximate distinct counts use HyperLogLog++ and percentiles use Spark's
percentile sketch; both merge map-side, so their state per group stays
small however hot the group.  The models (seasonal forecast, k-means over
visits, robust outlier scores over addresses) run on Spark aggregates and
Spark ML, never on data collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import urls
from clicklens.functions.timeparts import day_of
from clicklens.operators.traffic import hourly_counts, is_crawler, is_static
from clicklens.session import cut_lineage


def _n():
    return F.count(F.lit(1))


def approx_daily_ips(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct addresses per day, estimated with HyperLogLog++ (``rsd`` relative error)."""
    return hits.groupBy(day_of(F.col("ts")).alias("datestr")).agg(
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("ips_estimate")
    )


def approx_daily_visitors(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sessions per day, estimated; a NULL session counts as one value."""
    return detail.groupBy("year", "month", "day").agg(
        (F.approx_count_distinct("remote_user", rsd) + F.max(F.col("remote_user").isNull().cast("int")))
        .cast("bigint").alias("uv_estimate")
    )


def approx_stay_percentiles(visits: DataFrame, min_views: int = 100, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of time on page for pages with ``min_views`` stays.

    The rank error of each percentile is at most ``1/accuracy`` of the views.
    """
    stays = visits.where(F.col("stay_seconds").isNotNull()).withColumn("page", urls.page(F.col("request_url")))
    per_page = stays.groupBy("page").agg(
        _n().alias("views"),
        F.percentile_approx("stay_seconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_page.where(F.col("views") >= min_views).select(
        "page", "views", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def approx_top_pages(hits: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages with at least ``share`` of all pageviews.

    Counts combine map-side per page, so only one row per page and task is
    shuffled; the result holds exact counts, well within any tolerance.
    """
    counts = hits.groupBy(urls.page(F.col("request_url")).alias("page")).agg(_n().alias("pvs_estimate"))
    total = hits.count()
    return counts.where(F.col("pvs_estimate") >= F.lit(share * total)).select("page", "pvs_estimate")


def hourly_traffic_forecast(hits: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Forecast pageviews for the ``horizon_hours`` after the last observed hour.

    Each hour of day has a share of a day's traffic, taken over all history,
    so busy days weigh more than nearly empty ones.  The forecast is that
    share of the last 24 hours' traffic, with a band of two weighted standard
    deviations of the hour.  All inputs are hourly aggregates.
    """
    counts = hourly_counts(hits)
    first, last = counts.agg(F.min("hour_start"), F.max("hour_start")).collect()[0]
    if last is None:
        return counts.select(
            F.col("hour_start"), *[F.lit(None).cast("double").alias(c) for c in ("forecast_pvs", "lower_pvs", "upper_pvs")]
        ).limit(0)
    spark = hits.sparkSession
    first_col, last_col = (F.lit(hour).cast("timestamp_ntz") for hour in (first, last))
    hour = F.expr("INTERVAL 1 HOUR")
    # One row per hour since the first hit, empty hours included.
    history = spark.range(1).select(F.explode(F.sequence(first_col, last_col, hour)).alias("hour_start"))
    day = Window.partitionBy(F.to_date("hour_start"))
    filled = history.join(counts, "hour_start", "left").select(
        "hour_start", F.hour("hour_start").alias("h"), F.coalesce("pvs", F.lit(0)).alias("pvs")
    ).withColumn("day_pvs", F.sum("pvs").over(day))
    shares = filled.groupBy("h").agg(F.sum("pvs").alias("h_pvs")).withColumn(
        "share", F.col("h_pvs") / F.sum("h_pvs").over(Window.partitionBy())
    )
    missed = F.col("pvs") - F.col("share") * F.col("day_pvs")
    profile = filled.join(shares, "h").groupBy("h", "share").agg(
        F.sqrt(F.try_divide(F.sum(F.col("day_pvs") * missed * missed), F.sum("day_pvs"))).alias("std_pvs")
    )
    recent = counts.where(F.col("hour_start") > last_col - F.expr("INTERVAL 24 HOURS")).agg(F.sum("pvs")).collect()[0][0]
    future = spark.range(1).select(
        F.explode(F.sequence(last_col + hour, last_col + F.expr(f"INTERVAL {horizon_hours} HOURS"), hour)).alias("hour_start")
    ).withColumn("h", F.hour("hour_start"))
    point = F.coalesce("share", F.lit(0.0)) * F.lit(float(recent))
    band = 2 * F.coalesce("std_pvs", F.lit(0.0))
    return future.join(profile, "h", "left").select(
        "hour_start",
        point.alias("forecast_pvs"),
        F.greatest(point - band, F.lit(0.0)).alias("lower_pvs"),
        (point + band).alias("upper_pvs"),
    ).orderBy("hour_start")


def session_features(visits: DataFrame) -> DataFrame:
    """One row per visit: hits, duration, distinct pages and start hour."""
    v = visits.withColumn("page", urls.page(F.col("request_url")))
    return v.groupBy("session").agg(
        _n().alias("hits"),
        F.timestamp_diff("SECOND", F.min("ts"), F.max("ts")).alias("duration_seconds"),
        F.count_distinct("page").alias("pages"),
        F.hour(F.min("ts")).alias("start_hour"),
    )


def session_clusters(visits: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of visits over scaled log length, log duration,
    log pages and the start hour on the clock circle."""
    # Stored, since fitting the scaler and the clusters and assigning visits each read them.
    feats = cut_lineage(session_features(visits)).withColumns({
        "f_hits": F.log1p("hits"),
        "f_duration": F.log1p("duration_seconds"),
        "f_pages": F.log1p("pages"),
        "f_hour_sin": F.sin(F.col("start_hour") * (2 * 3.141592653589793 / 24)),
        "f_hour_cos": F.cos(F.col("start_hour") * (2 * 3.141592653589793 / 24)),
    })
    cols = ["f_hits", "f_duration", "f_pages", "f_hour_sin", "f_hour_cos"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "session", F.col("cluster").cast("int"), "hits", "duration_seconds", "pages", "start_hour"
    )


def address_features(hits: DataFrame) -> DataFrame:
    """Per address: volume, rate, agents, crawler marks, page spread, errors, static share."""
    h = hits.withColumn("page", urls.page(F.col("request_url")))
    return h.groupBy("ip").agg(
        _n().alias("hits"),
        F.count_distinct(F.date_trunc("minute", F.col("ts"))).alias("active_minutes"),
        F.count_distinct("user_agent").alias("agents"),
        F.avg(is_crawler(F.col("user_agent")).cast("double")).alias("crawler_share"),
        F.count_distinct("page").alias("pages"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"),
        F.avg(is_static(F.col("page")).cast("double")).alias("static_share"),
    ).withColumn("hits_per_minute", F.col("hits") / F.col("active_minutes"))


def suspicious_addresses(hits: DataFrame) -> DataFrame:
    """Robot-likeness score per address without labels.

    Each feature is turned into a robust z-score, (x - median) / (1.4826 *
    MAD), over all addresses; the score adds the positive parts of the
    rate, volume, page-spread, agent-count and error z-scores, plus a fixed
    weight for agents that name themselves crawlers, and a penalty for
    fetching no static files (browsers load them, robots seldom do).
    """
    feats = address_features(hits).withColumns({
        "x_rate": F.log1p("hits_per_minute"),
        "x_volume": F.log1p("hits"),
        "x_pages": F.log1p("pages"),
        "x_agents": F.col("agents").cast("double"),
        "x_errors": F.col("error_share"),
    })
    names = ["x_rate", "x_volume", "x_pages", "x_agents", "x_errors"]
    feats = feats.cache()
    med = feats.agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in names]).collect()[0]
    mad = feats.agg(*[F.percentile_approx(F.abs(F.col(c) - F.lit(med[c])), 0.5, 1000).alias(c) for c in names]).collect()[0]
    z = {c: (F.col(c) - F.lit(med[c])) / F.lit(max(1.4826 * (mad[c] or 0.0), 1e-6)) for c in names}
    score = sum(F.greatest(zc, F.lit(0.0)) for zc in z.values())
    score = score + F.lit(3.0) * F.col("crawler_share") + F.when(F.col("static_share") == 0, F.lit(0.5)).otherwise(F.lit(0.0))
    return feats.select(
        "ip", "hits", "hits_per_minute", "agents", "pages", "error_share", "static_share", "crawler_share",
        score.alias("score"),
    )
