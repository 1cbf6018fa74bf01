"""Profiling of the input tables: nulls, summaries, quantiles, histograms, correlations.

Each profile is one aggregate over the table (plus, for histograms, one small
aggregate for the shared bin edges), so a column list never causes a loop of
Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import country_of, safe_div
from staycast.operators.quantiles import exact_quantiles


def _long_form(row_exprs: list, schema_cols: list[str], df: DataFrame) -> DataFrame:
    """Evaluate one aggregate row of structs and explode it to one row per struct."""
    return df.agg(F.array(*row_exprs).alias("_rows")).select(
        F.inline("_rows")).select(*schema_cols)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns with at least one null."""
    counts = [F.struct(F.lit(c).alias("column_name"),
                       F.count_if(F.col(c).isNull()).alias("null_count")) for c in df.columns]
    return _long_form(counts, ["column_name", "null_count"], df).filter(F.col("null_count") > 0)


def summary_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, min, mean, median, sample std and the one-sigma band per column.

    Count, min, mean and std come from one aggregate; medians are exact order
    statistics found without buffering a column in one task.
    """
    medians = {c: exact_quantiles(df, c, [0.5])[0] for c in cols}
    rows = []
    for c in cols:
        v = F.col(c).cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("n"), F.min(v).alias("min"),
            F.avg(v).alias("mean"), F.lit(medians[c]).cast("double").alias("median"),
            F.stddev_samp(v).alias("std")))
    out = _long_form(rows, ["column_name", "n", "min", "mean", "median", "std"], df)
    return out.select("*", (F.col("mean") - F.col("std")).alias("mean_minus_std"),
                      (F.col("mean") + F.col("std")).alias("mean_plus_std"))


def quantile_table(df: DataFrame, cols: list[str], probs: list[float],
                   approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quantiles per column: exact and interpolated linearly at position p x (n - 1).

    ``approximate`` uses the bounded-memory sketch alone (rank error
    1/accuracy, values taken from the data).
    """
    if not approximate:
        rows = [(c, float(p), None if q is None else float(q))
                for c in cols for p, q in zip(probs, exact_quantiles(df, c, probs, accuracy))]
        return df.sparkSession.createDataFrame(
            rows, "column_name string, probability double, value double")
    rows = []
    for c in cols:
        arr = F.array(*[F.lit(float(p)) for p in probs])
        qs = F.percentile_approx(F.col(c).cast("double"), arr, accuracy)
        rows.append(F.struct(F.lit(c).alias("column_name"), qs.alias("qs")))
    out = _long_form(rows, ["column_name", "qs"], df)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (out.select("column_name", F.arrays_zip(probs_col.alias("probability"),
                                                   F.col("qs").alias("value")).alias("z"))
            .select("column_name", F.inline("z")))


def approx_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    ``percentile_approx`` keeps a summary of relative rank error 1/accuracy per
    group and merges partial summaries across the shuffle, so no group's values
    are ever buffered whole.
    """
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (df.groupBy(*by)
            .agg(F.percentile_approx(value, probs_col, accuracy).alias("qs"))
            .select(*by, F.inline(F.arrays_zip(probs_col.alias("probability"),
                                               F.col("qs").alias("value")))))


def feature_histograms(df: DataFrame, cols: list[str], by: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms per group on edges shared by all groups.

    Edges come from one aggregate of min and max per column (a single row on
    the driver); bins are computed with arithmetic, the last bin closed, and
    every (column, group, bin) cell is present, empty ones with count 0. A null
    group value is a group of its own.
    """
    edges = df.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                              F.max(F.col(c).cast("double")).alias("hi")).alias(c)
                     for c in cols]).first()
    present = [c for c in cols if edges[c]["lo"] is not None]
    if not present:
        return df.sparkSession.createDataFrame(
            [], f"column_name string, {by} int, bin int, lower double, upper double, count bigint")
    edge_structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"),
                             F.lit(float(edges[c]["lo"])).alias("lo"),
                             F.lit(float(edges[c]["hi"])).alias("hi")) for c in present]
    values = (df.select(by, F.explode(F.array(*edge_structs)).alias("s"))
              .select(by, "s.*").filter(F.col("v").isNotNull()))
    width = (F.col("hi") - F.col("lo")) / bins
    bin_no = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counted = (values.groupBy("column_name", by, bin_no.alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    spine = (df.select(by).distinct()
             .select(by, F.explode(F.array(*[
                 F.struct(F.lit(c).alias("column_name"), F.lit(float(edges[c]["lo"])).alias("lo"),
                          F.lit(float(edges[c]["hi"])).alias("hi")) for c in present])).alias("e"))
             .select(by, "e.*")
             .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    cond = ((spine["column_name"] == counted["column_name"]) & (spine["bin"] == counted["bin"])
            & spine[by].eqNullSafe(counted[by]))
    w = (spine["hi"] - spine["lo"]) / bins
    return (spine.join(counted, cond, "left")
            .select(spine["column_name"], spine[by], spine["bin"],
                    (spine["lo"] + (spine["bin"] - 1) * w).alias("lower"),
                    F.when(spine["bin"] == bins, spine["hi"])
                    .otherwise(spine["lo"] + spine["bin"] * w).alias("upper"),
                    F.coalesce(counted["count"], F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise complete rows.

    Each row is exploded into one (pair, x, y) row per ordered pair, and a
    grouped aggregate per pair computes count, covariance and standard
    deviations over the rows where both values are present. Partial
    aggregation collapses the exploded rows to one small buffer per pair and
    partition before the shuffle, and the aggregate stays small enough for
    quick code generation whatever the column count.
    """
    pairs = [(a, b) for a in cols for b in cols]
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p")).select("p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = (exploded.groupBy("col_a", "col_b")
             .agg(F.count_if(both).alias("n_pairs"), F.covar_samp(x, y).alias("cov"),
                  F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy")))
    corr = F.when((F.col("n_pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    clipped = F.when(corr > 1.0, 1.0).when(corr < -1.0, -1.0).otherwise(corr)
    return stats.select("col_a", "col_b", "n_pairs", clipped.alias("corr"))


def ratio_columns() -> dict:
    """Listing ratio expressions; a null operand or a zero divisor gives null."""
    hundred = F.lit(100.0)
    return {
        "accom_per_bed": safe_div("accommodates", "beds"),
        "baths_per_bed": safe_div("bathrooms", "beds"),
        "extra_guest_ratio": safe_div("guests_included", "accommodates"),
        "price_surge_percent": (safe_div("price_avg", "price") - 1) * hundred,
        "price_std_percent": safe_div("price_std", "price") * hundred,
        "cleaning_fee_percent": safe_div("cleaning_fee", "price") * hundred,
        "guest_fee_percent": safe_div("extra_people", "price") * hundred,
    }


def listing_ratios(listings: DataFrame) -> DataFrame:
    """Occupancy and price ratios per market listing: guests and baths per bed,
    included-guest share, price surge, spread and fee percentages."""
    return listings.select("listing_id", *[e.alias(n) for n, e in ratio_columns().items()])


def with_listing_ratios(listings: DataFrame) -> DataFrame:
    """The listings with their ratio columns appended (no join)."""
    return listings.withColumns(ratio_columns())


def partner_house_totals(partner: DataFrame) -> DataFrame:
    """Monthly rows, months with revenue and summed gross booking value per agency house."""
    return (partner.groupBy("agency_house_id")
            .agg(F.count(F.lit(1)).alias("months"), F.count("gbv").alias("gbv_months"),
                 F.coalesce(F.sum("gbv"), F.lit(0.0)).alias("gbv_total")))


def countries_in_data(accommodations: DataFrame, bookings: DataFrame,
                      availability: DataFrame) -> DataFrame:
    """Distinct accommodation codes per country in the master, the feed and availability.

    Each table is reduced to distinct (country, code) pairs before the union,
    so the feed's repeated rows never reach the final aggregate.
    """
    def codes(df, tag):
        return (df.select(country_of().alias("country"), "accommodation_code")
                .filter(F.col("accommodation_code").isNotNull()).distinct()
                .withColumn("src", F.lit(tag)))
    allc = codes(accommodations, "a").unionByName(codes(bookings, "b")).unionByName(
        codes(availability, "l"))
    return (allc.groupBy("country")
            .agg(F.count_if(F.col("src") == "a").alias("accommodations"),
                 F.count_if(F.col("src") == "b").alias("booked_codes"),
                 F.count_if(F.col("src") == "l").alias("listed_codes")))


def availability_coverage(availability: DataFrame) -> DataFrame:
    """Weeks listed, weeks with null value and mean availability per accommodation."""
    keyed = (availability.groupBy("accommodation_code", "year", "week")
             .agg(F.max("availability").alias("a")))
    return (keyed.groupBy("accommodation_code")
            .agg(F.count(F.lit(1)).alias("weeks_listed"),
                 F.count_if(F.col("a").isNull()).alias("weeks_null"),
                 F.avg("a").alias("mean_availability"))
            .select("accommodation_code", country_of().alias("country"), "weeks_listed",
                    "weeks_null", "mean_availability"))


def panel_means(panel: DataFrame) -> DataFrame:
    """Mean occupancy and availability per country, plus the mean of weekly means."""
    overall = (panel.groupBy("country")
               .agg(F.count(F.lit(1)).alias("panel_rows"),
                    F.avg("occupancy").alias("mean_occupancy"),
                    F.avg("availability").alias("mean_availability")))
    weekly = (panel.groupBy("country", "year", "week").agg(F.avg("occupancy").alias("m"))
              .groupBy("country").agg(F.avg("m").alias("mean_weekly_occupancy")))
    return overall.join(weekly, "country", "left")


def weekly_seasonality(panel: DataFrame) -> DataFrame:
    """Revenue, occupancy and availability per country and week number across years."""
    return (panel.groupBy("country", "week")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("revenue").alias("revenue_sum"),
                 F.avg("revenue").alias("revenue_mean"),
                 F.avg("occupancy").alias("occupancy_mean"),
                 F.avg("availability").alias("availability_mean")))
