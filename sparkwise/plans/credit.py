"""Credit application jobs: cleaning, scaling, encoding, splits, profiling and statistical tests.

The table has one row per loan application (key ``obs_id``) and the label ``response``
(1 good credit, 0 bad).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.operators import prepare, profile, stats
from sparkwise.operators.quantiles import numeric_long
from sparkwise.sources.tables import read_table

KEY = "obs_id"
LABEL = "response"


def credit(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_applications")


def numeric_features(df: DataFrame) -> list[str]:
    """Numeric columns other than the key (the label included)."""
    return profile.numeric_columns(df, exclude=[KEY])


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with a value in every column."""
    return prepare.drop_incomplete(credit(spark, folder))


DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM credit_applications
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(coalesce(amount, 0))
"""


def percentile_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag amounts above the table's 75th percentile (linear interpolation)."""
    return prepare.percentile_flag(credit(spark, folder), KEY, "amount", 0.75)


PERCENTILE_FLAG_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.75) AS p75 FROM credit_applications WHERE amount IS NOT NULL)
SELECT obs_id, amount, p75,
       CAST(CASE WHEN amount IS NULL THEN NULL WHEN amount > p75 THEN 1 ELSE 0 END AS INTEGER) AS high_amount
FROM credit_applications, q
"""


def standardize_columns(spark: SparkSession, folder: str, ddof: int = 0) -> DataFrame:
    """Z-scores of amount, duration and age (population deviation by default)."""
    return prepare.standardize(credit(spark, folder), KEY, ["amount", "duration", "age"], ddof=ddof)


STANDARDIZE_COLUMNS_SQL = """
WITH s AS (SELECT avg(amount) ma, stddev_pop(amount) sa, avg(duration) md, stddev_pop(duration) sd,
                  avg(age) mg, stddev_pop(age) sg FROM credit_applications)
SELECT obs_id,
  CASE WHEN amount IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (amount - ma) / sa END AS z_amount,
  CASE WHEN duration IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (duration - md) / sd END AS z_duration,
  CASE WHEN age IS NULL THEN NULL WHEN sg = 0 THEN 0.0 ELSE (age - mg) / sg END AS z_age
FROM credit_applications, s
"""


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """amount, duration and age rescaled to [0, 1]."""
    return prepare.minmax_scale(credit(spark, folder), KEY, ["amount", "duration", "age"])


MINMAX_SCALE_SQL = """
WITH s AS (SELECT min(amount) la, max(amount) ha, min(duration) ld, max(duration) hd, min(age) lg, max(age) hg
           FROM credit_applications)
SELECT obs_id,
  CASE WHEN amount IS NULL THEN NULL WHEN ha = la THEN 0.0 ELSE (amount - la) / (ha - la) END AS amount,
  CASE WHEN duration IS NULL THEN NULL WHEN hd = ld THEN 0.0 ELSE (duration - ld) / (hd - ld) END AS duration,
  CASE WHEN age IS NULL THEN NULL WHEN hg = lg THEN 0.0 ELSE (age - lg) / (hg - lg) END AS age
FROM credit_applications, s
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Level indexes and one-hot vectors of chk_acct and purpose, levels in sorted order."""
    return prepare.one_hot(credit(spark, folder), KEY, ["chk_acct", "purpose"])


def seeded_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 80/20 train/test split by a seeded hash of obs_id."""
    return prepare.seeded_split(credit(spark, folder), KEY, 0.2, seed=42)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Class-preserving train/test splits at p = 0.5, 0.7 and 0.8."""
    df = credit(spark, folder)
    parts = [prepare.stratified_split(df, KEY, LABEL, p, seed=42) for p in (0.5, 0.7, 0.8)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def undersample_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every response class cut to the size of the smallest, rows chosen by a seeded hash."""
    return prepare.undersample(credit(spark, folder), KEY, LABEL, seed=42).select(KEY, LABEL)


def synthetic_rows(spark: SparkSession, folder: str, num_samples: int = 10000) -> DataFrame:
    """Synthetic applications: each column drawn independently over its range or value set."""
    return prepare.synthesize_rows(credit(spark, folder), [KEY], num_samples, seed=42)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated applications with medians filled in and numbers clipped to the IQR fences."""
    return prepare.clean_table(credit(spark, folder), KEY, [LABEL])


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles, max, skew and kurtosis of each numeric column."""
    df = credit(spark, folder)
    return profile.numeric_summary(df, profile.numeric_columns(df))


def _long_union(columns: list[str], select: str) -> str:
    return " UNION ALL ".join(select.format(c=c) for c in columns)


_NUMERIC = ["obs_id", "history", "amount", "sav_acct", "employment", "install_rate", "duration", "age",
            "own_res", "response"]

NUMERIC_SUMMARY_SQL = """
WITH l AS ({long})
SELECT "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) < 2 THEN NULL ELSE stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       CASE WHEN count(v) < 3 THEN NULL WHEN var_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skew,
       CASE WHEN count(v) < 4 THEN NULL WHEN var_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
FROM l WHERE v IS NOT NULL GROUP BY "column"
""".format(long=_long_union(_NUMERIC, 'SELECT \'{c}\' AS "column", CAST({c} AS DOUBLE) AS v FROM credit_applications'))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values strictly outside the interquartile fences, per numeric column."""
    df = credit(spark, folder)
    return profile.iqr_outliers(df, profile.numeric_columns(df))


IQR_OUTLIERS_SQL = """
WITH l AS ({long}),
q AS (SELECT "column", quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3, count(v) n FROM l WHERE v IS NOT NULL GROUP BY "column")
SELECT q."column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / n AS outlier_percent
FROM q JOIN l USING ("column") WHERE v IS NOT NULL GROUP BY q."column", q1, q3, n
""".format(long=_long_union(_NUMERIC, 'SELECT \'{c}\' AS "column", CAST({c} AS DOUBLE) AS v FROM credit_applications'))


def grouped_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and duration by purpose and response, plus an overall row."""
    return profile.grouped_summary(credit(spark, folder), ["purpose", "response"], ["amount", "duration"])


GROUPED_SUMMARY_SQL = """
WITH l AS (
  SELECT purpose, response, 'amount' AS measure, CAST(amount AS DOUBLE) AS v FROM credit_applications
  UNION ALL SELECT purpose, response, 'duration', CAST(duration AS DOUBLE) FROM credit_applications)
SELECT purpose, response, measure, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median
FROM l GROUP BY GROUPING SETS ((purpose, response, measure), (measure))
"""


def histogram_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Age histogram (width 5 from 0) per response class."""
    return profile.histogram(credit(spark, folder), "age", ["response"], origin=0.0, width=5.0)


HISTOGRAM_BINS_SQL = """
WITH b AS (SELECT response, CAST(floor(age / 5.0) AS BIGINT) AS bin FROM credit_applications WHERE age IS NOT NULL)
SELECT response, bin, bin * 5.0 AS bin_start, (bin + 1) * 5.0 AS bin_end, count(*) AS count,
       count(*) / (sum(count(*)) OVER (PARTITION BY response) * 5.0) AS density
FROM b GROUP BY response, bin
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of amount per purpose."""
    return profile.box_stats(credit(spark, folder), "amount", ["purpose"])


BOX_STATS_SQL = """
WITH v AS (SELECT purpose, amount AS x FROM credit_applications WHERE amount IS NOT NULL),
q AS (SELECT purpose, count(*) n, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) median, quantile_cont(x, 0.75) q3
      FROM v GROUP BY purpose),
w AS (SELECT q.purpose, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) lo,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) hi
      FROM q JOIN v USING (purpose) GROUP BY q.purpose)
SELECT q.purpose, n, q1, median, q3, lo AS whisker_low, hi AS whisker_high,
       (SELECT count(*) FROM v WHERE v.purpose = q.purpose AND (x < lo OR x > hi)) AS outliers
FROM q JOIN w USING (purpose)
"""


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density of age per response class on a 512-point grid."""
    return profile.kernel_density(credit(spark, folder), "age", ["response"], points=512)


def crosstab_counts(spark: SparkSession, folder: str) -> DataFrame:
    """chk_acct by purpose counts with zero cells."""
    return profile.crosstab(credit(spark, folder), "chk_acct", "purpose")


CROSSTAB_COUNTS_SQL = """
WITH d AS (SELECT * FROM credit_applications WHERE chk_acct IS NOT NULL AND purpose IS NOT NULL)
SELECT a.chk_acct, b.purpose, (SELECT count(*) FROM d WHERE d.chk_acct = a.chk_acct AND d.purpose = b.purpose) AS count
FROM (SELECT DISTINCT chk_acct FROM d) a, (SELECT DISTINCT purpose FROM d) b
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and pairwise counts for every ordered pair of numeric columns."""
    df = credit(spark, folder)
    return stats.correlation_matrix(df, numeric_features(df))


def correlated_pairs(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Unordered column pairs with |r| above the threshold."""
    df = credit(spark, folder)
    cols = numeric_features(df)
    return stats.correlated_pairs(stats.correlation_matrix(df, cols), cols, threshold)


def correlation_tests(spark: SparkSession, folder: str) -> DataFrame:
    """r with a two-sided t-test p-value for each unordered pair of numeric columns."""
    df = credit(spark, folder)
    cols = numeric_features(df)
    return stats.correlation_tests(stats.correlation_matrix(df, cols), cols)


def two_sample_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled-variance t-test of amount between bad (0) and good (1) applicants."""
    return stats.two_sample_t_test(credit(spark, folder), LABEL, "amount")


def chi_square_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of purpose against response."""
    cells = profile.crosstab(credit(spark, folder), "purpose", LABEL)
    out = stats.chi_square(cells, [], "purpose", LABEL, "count")
    return out.select("statistic", "df", "p_value", F.col("n").cast("bigint"))


def treatment_effect_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of owning a residence on good credit, adjusted for age, duration and amount."""
    return stats.treatment_effect(credit(spark, folder), LABEL, "own_res", ["age", "duration", "amount"])


def kaplan_meier_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of loan duration until a bad outcome (response 0); good outcomes are censored."""
    return stats.kaplan_meier(credit(spark, folder), "duration", F.col(LABEL) == 0)


def _feature_frame(df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Rows without a null in any feature, the numeric features and the categorical ones."""
    numeric = profile.numeric_columns(df, exclude=[KEY, LABEL])
    categorical = ["chk_acct", "purpose"]
    kept = df.dropna(subset=[*numeric, *categorical, LABEL])
    return kept, numeric, categorical


def anova_feature_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by one-way ANOVA F against response, categorical ones one-hot encoded."""
    df, numeric, categorical = _feature_frame(credit(spark, folder))
    long = numeric_long(df, numeric, ids=[LABEL], name="feature").withColumnRenamed("value", "x")
    num_stats = long.groupBy("feature", LABEL).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("x").alias("_s"), F.sum(F.col("x") * F.col("x")).alias("_ss")
    )
    # Indicator features: per (column, level, class) counts give n, sum and sum of squares at once.
    cat = df.select(LABEL, *[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
        [LABEL], categorical, "column", "level")
    level_counts = cat.groupBy("column", "level", LABEL).agg(F.count(F.lit(1)).alias("_k"))
    # The label's classes and their sizes: one row per class.
    classes = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n")).collect()
    class_arr = F.array(*[F.struct(F.lit(r[LABEL]).alias(LABEL), F.lit(r["_n"]).alias("_n")) for r in classes])
    cells = cat.select("column", "level").distinct().select("column", "level", F.explode(class_arr).alias("c")) \
        .select("column", "level", f"c.{LABEL}", "c._n")
    cells = cells.join(level_counts, ["column", "level", LABEL], "left").na.fill(0, ["_k"])
    cat_stats = cells.select(
        F.concat_ws("=", "column", "level").alias("feature"), LABEL, "_n",
        F.col("_k").cast("double").alias("_s"), F.col("_k").cast("double").alias("_ss"),
    )
    f = stats.anova_f(num_stats.unionByName(cat_stats), LABEL)
    # One row per feature: the rank window runs over the features, not the data.
    rank = F.row_number().over(Window.orderBy(F.col("f_statistic").desc_nulls_last(), F.col("feature")))
    return f.select("feature", "f_statistic", "p_value", rank.cast("int").alias("rank"))


def mutual_info_feature_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mutual information with response; many-valued numbers binned by deciles."""
    df = credit(spark, folder)
    features = [c for c in df.columns if c not in (KEY, LABEL)]
    numeric = profile.numeric_columns(df, exclude=[KEY, LABEL])
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in numeric]).first()
    binned = [c for c in numeric if distinct[c] > 10]
    bounds = stats.decile_bins(df, binned) if binned else {}
    values = []
    for c in features:
        if c in bounds:
            arr = F.array(*[F.lit(float(b)) for b in bounds[c]])
            x = F.col(c).cast("double")
            v = F.when(x.isNull(), F.lit(None)).otherwise(F.size(F.filter(arr, lambda b: b < x)).cast("string"))
        else:
            v = F.col(c).cast("string")
        values.append(v.alias(c))
    long = df.select(LABEL, *values).unpivot([LABEL], features, "feature", "value")
    mi = stats.mutual_information(long, LABEL)
    rank = F.row_number().over(Window.orderBy(F.col("mi").desc(), F.col("feature")))
    return mi.select("feature", "mi", rank.cast("int").alias("rank"))
