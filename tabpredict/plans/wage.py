"""Labour survey jobs: the cleaned wage sample, state pay tiers and per-person wage features.

The sample is a row-wise filter of the raw survey, so it parallelises
perfectly and the union of two inputs' samples is the sample of their union.
State-level tables have one row per state.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabpredict.operators.ordered import exact_quantiles
from tabpredict.operators.curves import quadratic_by_group, with_peak
from tabpredict.operators.profile import chosen_histograms, row_identity
from tabpredict.session import scratch_path, store_report
from tabpredict.sources.tables import SURVEY_PEOPLE_SCHEMA, read_table, table_path, write_table

FOCAL_OCCUPATION = 4110  # waiting staff

# Columns of the cleaned sample, in order; two raw columns are renamed.
SAMPLE_RENAMES = {"uhourse": "uhours", "class94": "class"}
SAMPLE_COLUMNS = ["x", "hhid", "intmonth", "stfips", "weight", "earnwke", "uhours", "grade92", "race", "ethnic",
                  "age", "sex", "marital", "ownchild", "chldpres", "prcitshp", "state", "ind02", "occ2012",
                  "class", "unionmme", "unioncov", "lfsr94"]

# Filters of the sample, in order: positive hours, positive earnings, working age.
SAMPLE_FILTERS = [
    ("hours", lambda: F.col("uhourse").isNotNull() & (F.col("uhourse") != 0)),
    ("earnings", lambda: F.col("earnwke").isNotNull() & (F.col("earnwke") != 0)),
    ("age", lambda: F.col("age").between(16, 64)),
]

# Education level from the highest-grade code: (upper bound, label), first match wins.
EDUCATION_LEVELS = [
    ("lt", 39, "No high school diploma"),
    ("lt", 41, "High school diploma"),
    ("eq", 41, "Associate degree -- occupational/vocational"),
    ("eq", 42, "Associate degree -- academic program"),
    ("eq", 43, "Bachelor's degree"),
    ("lt", 46, "Master's degree/Professional school"),
]
EDUCATION_TOP = "PhD"
RACE_LABELS = {1: "White", 2: "Black", 3: "American Indian", 4: "Asian"}
RACE_OTHER = "Other"
# Industry labels kept by their code suffix; every other industry is pooled.
INDUSTRY_SUFFIXES = ["(7220 exc. 7224)", "(7224)", "(7211)", "(7130 exc. 7139)"]
PRIVATE_CLASSES = ["Private, For Profit", "Private, Nonprofit"]
TIER_LABELS = ["Low-pay states", "Medium-pay states", "High-pay states"]
UNION_YES, UNION_NO = "Union member/contract", "Non-member/no contract"


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The raw survey, read with its declared schema."""
    return spark.read.schema(SURVEY_PEOPLE_SCHEMA).parquet(table_path(folder, "survey_people"))


def clean_wage_sample(raw: DataFrame) -> DataFrame:
    """Employed persons with positive hours and earnings aged 16 to 64; two columns renamed."""
    cond = F.lit(True)
    for _, rule in SAMPLE_FILTERS:
        cond = cond & rule()
    return raw.where(cond).withColumnsRenamed(SAMPLE_RENAMES).select(*SAMPLE_COLUMNS)


def wage_sample_funnel(raw: DataFrame) -> DataFrame:
    """Rows kept after each successive filter of the sample (one aggregation)."""
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("all")]
    for name, rule in SAMPLE_FILTERS:
        cond = cond & rule()
        aggs.append(F.count_if(cond).alias(name))
    wide = raw.agg(*aggs)
    names = ["all"] + [n for n, _ in SAMPLE_FILTERS]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("step_name"), F.col(n).alias("rows"))
        for i, n in enumerate(names)])).alias("s")).select("s.*")


def store_wage_sample(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the cleaned sample as a Parquet table at ``out_path``; returns the rows kept after each filter.

    These are also added to the report ``wage_sample``.
    """
    raw = read_survey(spark, folder)
    write_table(clean_wage_sample(raw), out_path)
    funnel = wage_sample_funnel(raw)
    store_report(spark, "wage_sample", funnel)
    return funnel


def wage_sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wage sample, written as a table under the shared checkpoint folder and read back."""
    out = scratch_path(spark, "wage_sample")
    store_wage_sample(spark, folder, out)
    return spark.read.parquet(out)


WAGE_SAMPLE_EXTRACT_SQL = """
SELECT x, hhid, intmonth, stfips, weight, earnwke, uhourse AS uhours, grade92, race, ethnic, age, sex, marital,
       ownchild, chldpres, prcitshp, state, ind02, occ2012, class94 AS class, unionmme, unioncov, lfsr94
FROM survey_people
WHERE uhourse IS NOT NULL AND uhourse <> 0 AND earnwke IS NOT NULL AND earnwke <> 0 AND age BETWEEN 16 AND 64
"""

_SAMPLE_SQL = "(" + WAGE_SAMPLE_EXTRACT_SQL + ")"


def focal_sample(spark: SparkSession, folder: str, occupation: int = FOCAL_OCCUPATION) -> DataFrame:
    sample = clean_wage_sample(read_survey(spark, folder)).where(F.col("occ2012") == occupation)
    return sample.withColumn("y", F.col("earnwke") / F.col("uhours"))


def state_tiers_frame(sample: DataFrame, labels=TIER_LABELS) -> DataFrame:
    """States ranked by mean hourly wage (ties by code) and cut into equal consecutive tiers.

    The ranking runs over the per-state aggregate: one row per state.
    """
    per_state = sample.groupBy("stfips").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y_mean"))
    w = Window.orderBy(F.col("y_mean").asc(), F.col("stfips").asc_nulls_first())
    ranked = per_state.withColumns({"rank": F.row_number().over(w).cast("int"),
                                    "_tier": F.ntile(len(labels)).over(w)})
    tier = F.element_at(F.array(*[F.lit(s) for s in labels]), F.col("_tier"))
    return ranked.select("stfips", "n", "y_mean", "rank", tier.alias("state_group"))


def wage_state_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by the focal occupation's mean hourly wage and cut into three pay tiers."""
    return state_tiers_frame(focal_sample(spark, folder))


_TIERS_CTE = """tiers AS (
  SELECT stfips, n, y_mean, CAST(row_number() OVER w AS INTEGER) AS rank,
         ['Low-pay states', 'Medium-pay states', 'High-pay states'][ntile(3) OVER w] AS state_group
  FROM (SELECT stfips, count(*) AS n, avg(earnwke / uhours) AS y_mean FROM """ + _SAMPLE_SQL + """ s
        WHERE occ2012 = 4110 GROUP BY 1)
  WINDOW w AS (ORDER BY y_mean, stfips))"""

WAGE_STATE_TIERS_SQL = "WITH " + _TIERS_CTE + " SELECT * FROM tiers"


def education_level(col: str = "grade92"):
    c = F.col(col)
    out = None
    for op, bound, label in EDUCATION_LEVELS:
        cond = (c < bound) if op == "lt" else (c == bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(EDUCATION_TOP)))


def wage_features_frame(sample: DataFrame, state_wages: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per-person features of the hourly wage models.

    ``state_wages`` and ``tiers`` have one row per state, small enough for Spark to broadcast them.
    """
    race = F.col("race")
    race_new = None
    for code, label in RACE_LABELS.items():
        race_new = F.when(race == code, F.lit(label)) if race_new is None else race_new.when(race == code, F.lit(label))
    race_new = race_new.otherwise(F.lit(RACE_OTHER))
    kept_industry = F.lit(False)
    for suffix in INDUSTRY_SUFFIXES:
        kept_industry = kept_industry | F.col("ind02").endswith(suffix)
    union = (F.when(F.col("unionmme").isNull(), F.lit(None).cast("string"))
             .when(F.col("unionmme") == "Yes", F.lit(UNION_YES))
             .when(F.col("unioncov").isNull(), F.lit(None).cast("string"))
             .when(F.col("unioncov") == "Yes", F.lit(UNION_YES))
             .otherwise(F.lit(UNION_NO)))
    feats = sample.select(
        "x", "y", "age", (F.col("age") * F.col("age")).cast("int").alias("age_squared"), "sex",
        education_level().alias("educ_level"), race_new.alias("race_new"),
        F.when(F.coalesce(kept_industry, F.lit(False)), F.col("ind02")).otherwise(F.lit("Other")).alias("industry"),
        F.when(F.col("class").isin(*PRIVATE_CLASSES), F.col("class")).otherwise(F.lit("Government")).alias("class_new"),
        union.alias("union_status"), "stfips")
    floors = state_wages.select("stfips", "min_wage")
    groups = tiers.select("stfips", "state_group")
    out = feats.join(floors, on="stfips", how="left").join(groups, on="stfips", how="left")
    return out.select("x", "y", "age", "age_squared", "sex", "educ_level", "race_new", "industry", "class_new",
                      "union_status", "min_wage", "state_group")


def wage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-person feature table for the focal occupation's hourly wage models."""
    sample = focal_sample(spark, folder)
    state_wages = spark.read.parquet(table_path(folder, "state_wages"))
    return wage_features_frame(sample, state_wages, state_tiers_frame(sample))


_FEATURES_CTE = _TIERS_CTE + """,
feats AS (
  SELECT s.x, s.earnwke / s.uhours AS y, s.age, CAST(s.age * s.age AS INTEGER) AS age_squared, s.sex,
         CASE WHEN s.grade92 < 39 THEN 'No high school diploma' WHEN s.grade92 < 41 THEN 'High school diploma'
              WHEN s.grade92 = 41 THEN 'Associate degree -- occupational/vocational'
              WHEN s.grade92 = 42 THEN 'Associate degree -- academic program'
              WHEN s.grade92 = 43 THEN 'Bachelor''s degree'
              WHEN s.grade92 < 46 THEN 'Master''s degree/Professional school' ELSE 'PhD' END AS educ_level,
         CASE s.race WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'American Indian' WHEN 4 THEN 'Asian'
              ELSE 'Other' END AS race_new,
         CASE WHEN s.ind02 LIKE '%(7220 exc. 7224)' OR s.ind02 LIKE '%(7224)' OR s.ind02 LIKE '%(7211)'
                   OR s.ind02 LIKE '%(7130 exc. 7139)' THEN s.ind02 ELSE 'Other' END AS industry,
         CASE WHEN s.class IN ('Private, For Profit', 'Private, Nonprofit') THEN s.class ELSE 'Government' END
           AS class_new,
         CASE WHEN s.unionmme IS NULL THEN NULL WHEN s.unionmme = 'Yes' THEN 'Union member/contract'
              WHEN s.unioncov IS NULL THEN NULL WHEN s.unioncov = 'Yes' THEN 'Union member/contract'
              ELSE 'Non-member/no contract' END AS union_status,
         w.min_wage, t.state_group
  FROM """ + _SAMPLE_SQL + """ s
  LEFT JOIN state_wages w ON w.stfips = s.stfips
  LEFT JOIN tiers t ON t.stfips = s.stfips
  WHERE s.occ2012 = 4110)"""

WAGE_FEATURES_SQL = "WITH " + _FEATURES_CTE + " SELECT * FROM feats"


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct row ids and distinct households of the focal sample; a NULL counts as a value."""
    sample = focal_sample(spark, folder)

    def n_distinct(c: str):
        return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))

    return sample.agg(F.count(F.lit(1)).alias("rows"), n_distinct("x").cast("long").alias("distinct_x"),
                      n_distinct("hhid").cast("long").alias("distinct_hhid"))


DISTINCT_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT x) + max(CASE WHEN x IS NULL THEN 1 ELSE 0 END) AS distinct_x,
       count(DISTINCT hhid) + max(CASE WHEN hhid IS NULL THEN 1 ELSE 0 END) AS distinct_hhid
FROM """ + _SAMPLE_SQL + """ s WHERE occ2012 = 4110
"""


def state_wage_floor_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: workers, mean hourly wage, the state minimum wage and the share earning below it."""
    sample = clean_wage_sample(read_survey(spark, folder)).withColumn("y", F.col("earnwke") / F.col("uhours"))
    floors = spark.read.parquet(table_path(folder, "state_wages")).select("stfips", "min_wage")
    joined = sample.select("stfips", "y").join(floors, on="stfips", how="left")
    return joined.groupBy("stfips").agg(
        F.count(F.lit(1)).alias("workers"), F.avg("y").alias("mean_wage"), F.first("min_wage").alias("min_wage"),
        F.avg(F.when(F.col("min_wage").isNotNull(), (F.col("y") < F.col("min_wage")).cast("double"))).alias("below_share"))


STATE_WAGE_FLOOR_GAP_SQL = """
SELECT s.stfips, count(*) AS workers, avg(s.earnwke / s.uhours) AS mean_wage, any_value(w.min_wage) AS min_wage,
       avg(CASE WHEN w.min_wage IS NOT NULL THEN CAST(s.earnwke / s.uhours < w.min_wage AS DOUBLE) END)
         AS below_share
FROM """ + _SAMPLE_SQL + """ s LEFT JOIN state_wages w ON w.stfips = s.stfips
GROUP BY 1
"""


def wage_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly wage quartiles and mean by education level and sex in the focal occupation."""
    feats = wage_features(spark, folder)
    means = feats.groupBy("educ_level", "sex").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_y"))
    qs = exact_quantiles(feats, "y", [0.25, 0.5, 0.75], by=["educ_level", "sex"], names=["q1", "median", "q3"])
    out = means.join(qs.drop("n"), on=["educ_level", "sex"], how="left")
    return out.select("educ_level", "sex", "n", "mean_y", "q1", "median", "q3")


WAGE_BY_EDUCATION_SQL = "WITH " + _FEATURES_CTE + """
SELECT educ_level, sex, count(*) AS n, avg(y) AS mean_y, quantile_cont(y, 0.25) AS q1,
       quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
FROM feats GROUP BY 1, 2
"""


def repeat_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows that repeat another row in everything but the row number, each with the first row's number."""
    people = read_table(spark, folder, "survey_people")
    rows = people.select("x", "hhid", *row_identity(people, [c for c in people.columns if c != "x"]))
    same = Window.partitionBy(*[c for c in rows.columns if c != "x"])
    return rows.withColumn("original_x", F.min("x").over(same)).where("x > original_x").select("x", "original_x", "hhid")


REPEAT_INTERVIEWS_SQL = """
SELECT x, original_x, hhid FROM (
  SELECT *, min(x) OVER (PARTITION BY hhid, intmonth, stfips, weight, earnwke, uhourse, grade92, race, ethnic, age, sex, marital,
                         ownchild, chldpres, prcitshp, state, ind02, occ2012, class94, unionmme, unioncov, lfsr94) AS original_x
  FROM survey_people)
WHERE x > original_x
"""


def wage_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Quadratic age profile of the focal occupation's hourly wage beside the plain mean at each age.

    Counts and means per age are all the curve needs, a table no longer than working life.
    """
    ages = wage_features(spark, folder).groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_y"))
    rows = ages.collect()
    if not rows:
        return ages.withColumn("fitted", F.col("mean_y"))
    age, n, mean = (np.array([r[c] for r in rows], float) for c in ("age", "n", "mean_y"))
    u = (age - age.mean()) / max(age.std(), 1.0)  # centred and scaled, so that its powers stay far from collinear
    design = np.stack([np.ones_like(u), u, u * u], axis=1)
    root = np.sqrt(n)
    coef = np.linalg.lstsq(design * root[:, None], mean * root, rcond=None)[0]
    return spark.createDataFrame([(r["age"], r["n"], r["mean_y"], float(v)) for r, v in zip(rows, design @ coef)],
                                 "age int, n long, mean_y double, fitted double")


WAGE_AGE_CURVE_SQL = "WITH " + _FEATURES_CTE + """,
a AS (SELECT age, count(*) AS n, avg(y) AS mean_y FROM feats GROUP BY age),
l AS (SELECT *, age - (SELECT sum(n * age) / sum(n) FROM a) AS u FROM a),
q AS (SELECT *, u * u - (SELECT sum(n * u * u) / sum(n) FROM l)
                - u * coalesce((SELECT sum(n * u * u * u) / nullif(sum(n * u * u), 0) FROM l), 0) AS v FROM l),
b AS (SELECT sum(n * mean_y) / sum(n) AS b0, coalesce(sum(n * u * mean_y) / nullif(sum(n * u * u), 0), 0) AS b1,
             CASE WHEN count(*) > 2 THEN sum(n * v * mean_y) / sum(n * v * v) ELSE 0 END AS b2 FROM q)
SELECT age, n, mean_y, b0 + b1 * u + b2 * v AS fitted FROM q, b
"""


def occupation_wage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The age at which the hourly wage of each occupation peaks, by a quadratic age profile of its own.

    Occupations with fewer than three distinct ages have no profile.
    """
    people = clean_wage_sample(read_survey(spark, folder)).select("occ2012", "age", (F.col("earnwke") / F.col("uhours")).alias("y"))
    return with_peak(quadratic_by_group(people, "age", "y", ["occ2012"])).select(
        "occ2012", "n", "intercept", "slope", "curvature", F.col("peak_x").alias("peak_age"), F.col("peak_y").alias("peak_wage"))


def wage_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings, hours, hourly wage and age in the focal occupation, counted in bins chosen from the data."""
    people = focal_sample(spark, folder).withColumn("y", F.col("earnwke") / F.col("uhours"))
    return chosen_histograms(people, ["earnwke", "uhours", "y", "age"])


def sex_wage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly wage gap between men and women of each occupation, and how much of it age and education explain.

    People are compared within cells of equal age and education. ``composition`` is the part of
    ``gap`` due to men and women being spread differently over the cells that have both, at men's wages; ``unexplained``
    is their different pay within these cells; ``unmatched`` comes from cells with one sex, and is 0 without such
    cells. All three are NULL if no cell has both sexes, and ``gap`` is NULL if the occupation lacks one.
    """
    people = clean_wage_sample(read_survey(spark, folder)).where(F.col("sex").isin(1, 2))
    y, man = F.col("earnwke") / F.col("uhours"), F.col("sex") == 1
    cells = people.groupBy("occ2012", "age", education_level().alias("educ_level")).agg(
        F.count_if(man).alias("m"), F.count_if(~man).alias("f"),
        F.coalesce(F.sum(F.when(man, y)), F.lit(0.0)).alias("m_pay"), F.coalesce(F.sum(F.when(~man, y)), F.lit(0.0)).alias("f_pay"))
    both = (F.col("m") > 0) & (F.col("f") > 0)
    sums = cells.groupBy("occ2012").agg(
        *[F.sum(c).alias(c) for c in ("m", "f", "m_pay", "f_pay")],
        *[F.sum(F.when(both, F.col(c))).alias(f"both_{c}") for c in ("m", "f", "m_pay", "f_pay")],
        F.sum(F.when(both, F.col("f") * F.col("m_pay") / F.col("m"))).alias("f_at_m_pay"), F.count_if(~both).alias("one_sex"))
    parts = sums.select(
        "occ2012", F.col("m").alias("men"), F.col("f").alias("women"), F.expr("try_divide(m_pay, m) - try_divide(f_pay, f)").alias("gap"),
        F.expr("both_m_pay / both_m - f_at_m_pay / both_f").alias("composition"),
        F.expr("(f_at_m_pay - both_f_pay) / both_f").alias("unexplained"), "one_sex")
    rest = F.when(F.col("composition").isNotNull(),
                  F.when(F.col("one_sex") == 0, 0.0).otherwise(F.col("gap") - F.col("composition") - F.col("unexplained")))
    return parts.withColumn("unmatched", rest).drop("one_sex")


SEX_WAGE_GAP_SQL = """
WITH s AS (
  SELECT occ2012, sex, earnwke / uhours AS y, [age, CASE WHEN grade92 < 39 THEN 1 WHEN grade92 < 41 THEN 2 WHEN grade92 < 44 THEN grade92
                                                         WHEN grade92 < 46 THEN 3 ELSE 4 END] AS cell
  FROM """ + _SAMPLE_SQL + """ p WHERE sex IN (1, 2)),
c AS (SELECT occ2012, cell, count(*) FILTER (sex = 1) AS m, count(*) FILTER (sex = 2) AS f,
             avg(y) FILTER (sex = 1) AS m_y, avg(y) FILTER (sex = 2) AS f_y FROM s GROUP BY 1, 2),
d AS (SELECT occ2012, sum((m_share - f_share) * m_y) AS composition, sum(f_share * (m_y - f_y)) AS unexplained
      FROM (SELECT *, m / sum(m) OVER o AS m_share, f / sum(f) OVER o AS f_share FROM c WHERE m > 0 AND f > 0
            WINDOW o AS (PARTITION BY occ2012)) GROUP BY 1),
g AS (SELECT occ2012, count(*) FILTER (sex = 1) AS men, count(*) FILTER (sex = 2) AS women,
             avg(y) FILTER (sex = 1) - avg(y) FILTER (sex = 2) AS gap FROM s GROUP BY 1)
SELECT g.*, composition, unexplained, gap - composition - unexplained AS unmatched FROM g LEFT JOIN d USING (occ2012)
"""
