"""Firm panel jobs: padding, exit and fast-growth labels, financial ratios, imputation.

The firm panel has one row per (comp_id, year), with gaps, and exact duplicate
rows. Rows that share (comp_id, year) are copies, so de-duplication hashes the
key only. Every per-firm computation is a window partitioned by comp_id: one
firm's dozen years, never a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabpredict.functions.scalar import clip, flag, recode_ranges, safe_log, try_ratio
from tabpredict.operators.clean import fit_means
from tabpredict.operators.panel import (
    complete_panel,
    dedupe_rows,
    exit_label,
    panel_lag,
    panel_lead,
    threshold_flag,
    turnover_ratio,
)
from tabpredict.sources.tables import read_table

KEY = ["comp_id", "year"]

# Two-digit industry codes pooled into categories; rules apply in this order,
# each to the result of the previous one, and a missing code becomes 99.
IND2_RULES = [("gt", 56, None, 60), ("lt", 26, None, 20), ("between_open", 35, 55, 40), ("eq", 31, None, 30)]
IND2_MISSING = 99

# Profit-and-loss items divided by sales, and balance-sheet items divided by total assets.
PL_ITEMS = ["extra_exp", "extra_inc", "extra_profit_loss", "inc_bef_tax", "inventories", "material_exp",
            "profit_loss_year", "personnel_exp"]
BS_ITEMS = ["intang_assets", "curr_liab", "fixed_assets", "liq_assets", "curr_assets", "share_eq",
            "subscribed_cap", "tang_assets"]
# Ratios that must lie in [0, 1]: flagged and clipped above 1 (flag_high), then below 0 (flag_error).
UNIT_RATIOS = ["extra_exp_pl", "extra_inc_pl", "inventories_pl", "material_exp_pl", "personnel_exp_pl",
               "curr_liab_bs", "fixed_assets_bs", "liq_assets_bs", "curr_assets_bs", "subscribed_cap_bs",
               "intang_assets_bs"]
# Ratios that may be negative: clipped to [-1, 1] with low, high and zero flags, plus their square.
SIGNED_RATIOS = ["extra_profit_loss_pl", "inc_bef_tax_pl", "profit_loss_year_pl", "share_eq_bs"]
ASSET_PARTS = ["intang_assets", "curr_assets", "fixed_assets"]


def industry_category_col(col: str = "ind2"):
    return recode_ranges(col, IND2_RULES, null_value=IND2_MISSING)


def deduped_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The firm panel with exact duplicate rows counted once."""
    return dedupe_rows(read_table(spark, folder, "firm_panel"), KEY)


# --------------------------------------------------------------------------- padding

def firm_panel_complete(spark: SparkSession, folder: str, lo: int = 2005, hi: int = 2016) -> DataFrame:
    """Every observed firm x every observed year within [lo, hi]; ``present`` marks reported rows."""
    panel = deduped_panel(spark, folder).where(F.col("year").between(lo, hi))
    padded = complete_panel(panel.select("comp_id", "year", "sales", "exit_year"))
    return padded.select("comp_id", "year", "present", "sales", "exit_year")


FIRM_PANEL_COMPLETE_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel WHERE year BETWEEN 2005 AND 2016),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p)
SELECT f.comp_id, y.year, CASE WHEN p.comp_id IS NULL THEN 0 ELSE 1 END AS present, p.sales, p.exit_year
FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year
"""


# --------------------------------------------------------------------------- exit label

def exit_labelled_panel(panel: DataFrame, horizon: int = 2) -> DataFrame:
    """Pad the panel and add ``status_alive`` and the two-year exit label ``default``."""
    padded = complete_panel(panel)
    alive, _ = exit_label("sales", horizon)
    with_alive = padded.withColumn("status_alive", alive)
    _, label = exit_label("sales", horizon)
    return with_alive.withColumn("default", label)


def firm_exit_labels(spark: SparkSession, folder: str, last_year: int = 2013) -> DataFrame:
    """1 if a firm is alive (positive sales) now and not alive two years later, on the padded panel."""
    panel = deduped_panel(spark, folder).where(F.col("year") != 2016).select("comp_id", "year", "sales")
    labelled = exit_labelled_panel(panel)
    return labelled.where(F.col("year") <= last_year).select("comp_id", "year", "status_alive", "default")


FIRM_EXIT_LABELS_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel WHERE year <> 2016),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p),
g AS (
  SELECT f.comp_id, y.year, CASE WHEN p.sales > 0 THEN 1 ELSE 0 END AS status_alive
  FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year),
l AS (SELECT *, lead(status_alive, 2) OVER (PARTITION BY comp_id ORDER BY year) AS ahead FROM g)
SELECT comp_id, year, status_alive,
       CASE WHEN status_alive = 0 THEN 0 WHEN ahead IS NULL THEN NULL WHEN ahead = 0 THEN 1 ELSE 0 END
         AS "default"
FROM l WHERE year <= 2013
"""


# --------------------------------------------------------------------------- fast growth label

def fast_growth_frame(panel: DataFrame, threshold: float = 5.0, lo: int = 2010, hi: int = 2015,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-asset turnover growth labels on the padded panel of non-exited firms.

    Negative sales and fixed assets become 1; turnover is sales over the mean
    of this and last year's fixed assets (0 when fixed assets are 0), its log
    change is compared with ``threshold`` (log points), and the future label
    reads next year's flag within the firm.
    """
    rows = (panel.where(F.col("year").between(lo, hi) & F.col("exit_year").isNull())
            .select("comp_id", "year", "sales", "fixed_assets", *extra))
    padded = complete_panel(rows, present_col=None)
    floored = padded.withColumns({
        "sales": F.when(F.col("sales") < 0, F.lit(1.0)).otherwise(F.col("sales")),
        "fixed_assets": F.when(F.col("fixed_assets") < 0, F.lit(1.0)).otherwise(F.col("fixed_assets")),
    })
    fat = turnover_ratio("sales", "fixed_assets")
    out = floored.withColumn("fat", F.when(fat < 0, F.lit(1.0)).otherwise(fat))
    out = out.withColumn("ln_fat", F.when(F.col("fat") > 0, F.log("fat")).when(F.col("fat").isNotNull(), 0.0))
    out = out.withColumn("d1_ln_fat", F.col("ln_fat") - panel_lag("ln_fat"))
    out = out.withColumn("fast_growth", threshold_flag("d1_ln_fat", threshold))
    return out.withColumn("future_fast_growth", panel_lead("fast_growth"))


def firm_fast_growth_labels(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Label each firm-year by whether fixed-asset turnover grows by more than ``threshold`` next year."""
    out = fast_growth_frame(deduped_panel(spark, folder), threshold)
    return out.select("comp_id", "year", "fat", "ln_fat", "d1_ln_fat", "fast_growth", "future_fast_growth")


_FAST_GROWTH_CTES = """
p AS (SELECT DISTINCT * FROM firm_panel),
r AS (SELECT * FROM p WHERE year BETWEEN 2010 AND 2015 AND exit_year IS NULL),
f AS (SELECT DISTINCT comp_id FROM r),
y AS (SELECT DISTINCT year FROM r),
g AS (
  SELECT f.comp_id, y.year,
         CASE WHEN r.sales < 0 THEN 1.0 ELSE r.sales END AS sales,
         CASE WHEN r.fixed_assets < 0 THEN 1.0 ELSE r.fixed_assets END AS fa
  FROM f CROSS JOIN y LEFT JOIN r ON r.comp_id = f.comp_id AND r.year = y.year),
a AS (SELECT *, lag(fa) OVER (PARTITION BY comp_id ORDER BY year) AS fa_prev FROM g),
b AS (
  SELECT comp_id, year,
         CASE WHEN fa = 0 THEN 0.0 ELSE sales / nullif((fa + fa_prev) / 2, 0) END AS fat0
  FROM a),
c AS (
  SELECT comp_id, year, CASE WHEN fat0 < 0 THEN 1.0 ELSE fat0 END AS fat FROM b),
d AS (
  SELECT comp_id, year, fat,
         CASE WHEN fat > 0 THEN ln(fat) WHEN fat IS NOT NULL THEN 0.0 END AS ln_fat FROM c),
e AS (SELECT *, ln_fat - lag(ln_fat) OVER (PARTITION BY comp_id ORDER BY year) AS d1_ln_fat FROM d),
fg AS (SELECT *, CASE WHEN d1_ln_fat > 5 THEN 1 ELSE 0 END AS fast_growth FROM e),
lab AS (
  SELECT *, lead(fast_growth) OVER (PARTITION BY comp_id ORDER BY year) AS future_fast_growth FROM fg)
"""

FIRM_FAST_GROWTH_LABELS_SQL = "WITH " + _FAST_GROWTH_CTES + """
SELECT comp_id, year, fat, ln_fat, d1_ln_fat, fast_growth, future_fast_growth FROM lab
"""


def fast_growth_by_year(spark: SparkSession, folder: str, threshold: float = 5.0, lo: int = 2010,
                        hi: int = 2015) -> DataFrame:
    """Firm-years by fast-growth label and year, empty cells included, with the share in the year."""
    labels = firm_fast_growth_labels(spark, folder, threshold)
    counts = labels.groupBy("year", "fast_growth").agg(F.count(F.lit(1)).alias("n"))
    grid = (labels.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))
            .withColumn("fast_growth", F.explode(F.array(F.lit(0), F.lit(1)))))
    cells = grid.join(counts, on=["year", "fast_growth"], how="left").fillna(0, subset=["n"])
    totals = counts.groupBy("year").agg(F.sum("n").alias("_year_rows"))
    out = cells.join(totals, on="year", how="left")
    return out.select("year", "fast_growth", F.col("n").cast("long").alias("n"),
                      F.try_divide(F.col("n").cast("double"), F.col("_year_rows")).alias("share"))


FAST_GROWTH_BY_YEAR_SQL = "WITH " + _FAST_GROWTH_CTES + """,
grid AS (SELECT yy.year, c.fast_growth FROM range(2010, 2016) yy(year), (VALUES (0), (1)) c(fast_growth)),
cnt AS (SELECT year, fast_growth, count(*) AS n FROM lab GROUP BY 1, 2),
tot AS (SELECT year, count(*) AS t FROM lab GROUP BY 1)
SELECT CAST(grid.year AS INTEGER) AS year, grid.fast_growth, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n,
       coalesce(cnt.n, 0) / tot.t AS share
FROM grid LEFT JOIN cnt ON cnt.year = grid.year AND cnt.fast_growth = grid.fast_growth
LEFT JOIN tot ON tot.year = grid.year
"""


# --------------------------------------------------------------------------- sales growth

def sales_growth_frame(panel: DataFrame) -> DataFrame:
    """Log sales in millions and its within-firm change, clipped to +/-1.5 with flags, on the padded panel."""
    padded = complete_panel(panel.select("comp_id", "year", "sales"), present_col=None)
    sales = F.when(F.col("sales") < 0, F.lit(1.0)).otherwise(F.col("sales"))
    out = padded.withColumns({
        "sales_mil": sales / 1e6,
        "sales_mil_log": safe_log("sales", scale=1e6, negative_to=1.0),
    })
    out = out.withColumn("d1_sales_mil_log", F.col("sales_mil_log") - panel_lag("sales_mil_log"))
    d1 = F.col("d1_sales_mil_log")
    return out.withColumns({
        "d1_sales_mil_log_mod": F.coalesce(clip(d1, -1.5, 1.5), F.lit(0.0)),
        "flag_low_d1": flag(d1 < -1.5),
        "flag_high_d1": flag(d1 > 1.5),
    })


def firm_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Log sales in millions and its change from the previous year within each firm."""
    out = sales_growth_frame(deduped_panel(spark, folder))
    return out.select("comp_id", "year", "sales_mil", "sales_mil_log", "d1_sales_mil_log",
                      "d1_sales_mil_log_mod", "flag_low_d1", "flag_high_d1")


FIRM_SALES_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p),
g AS (
  SELECT f.comp_id, y.year, CASE WHEN p.sales < 0 THEN 1.0 ELSE p.sales END AS sales
  FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year),
l AS (
  SELECT comp_id, year, sales / 1e6 AS sales_mil,
         CASE WHEN sales > 0 THEN ln(sales / 1e6) WHEN sales = 0 THEN 0.0 END AS sales_mil_log FROM g),
d AS (
  SELECT *, sales_mil_log - lag(sales_mil_log) OVER (PARTITION BY comp_id ORDER BY year) AS d1_sales_mil_log
  FROM l)
SELECT comp_id, year, sales_mil, sales_mil_log, d1_sales_mil_log,
       coalesce(CASE WHEN d1_sales_mil_log > 1.5 THEN 1.5 WHEN d1_sales_mil_log < -1.5 THEN -1.5
                     ELSE d1_sales_mil_log END, 0.0) AS d1_sales_mil_log_mod,
       CAST(d1_sales_mil_log < -1.5 AS INTEGER) AS flag_low_d1,
       CAST(d1_sales_mil_log > 1.5 AS INTEGER) AS flag_high_d1
FROM d
"""


# --------------------------------------------------------------------------- age and new firms

def age_new_frame(labels: DataFrame) -> DataFrame:
    """Firm age, the new-firm flag and the growth value corrected for new firms.

    ``labels`` carries ``year``, ``founded_year``, ``balsheet_notfullyear`` and
    ``d1_ln_fat``. The steps run in order: age floored at 0; new if age <= 1 or
    a partial year; growth 0 for new firms; any missing growth then marks the
    firm new with growth 0.
    """
    raw_age = F.col("year") - F.col("founded_year")
    out = labels.withColumn("age", F.when(raw_age < 0, F.lit(0)).otherwise(raw_age))
    out = out.withColumn("new", F.when(F.col("age") <= 1, 1).when(F.col("age") > 1, 0))
    out = out.withColumn("new", F.when(F.col("balsheet_notfullyear").isNull(), F.lit(None).cast("int"))
                         .when(F.col("balsheet_notfullyear") == 1, F.lit(1)).otherwise(F.col("new")))
    out = out.withColumn("d1_ln_fat_mod", F.when(F.col("new") == 1, F.lit(0.0))
                         .when(F.col("new").isNull(), F.lit(None).cast("double"))
                         .otherwise(F.col("d1_ln_fat")))
    missing = F.col("d1_ln_fat_mod").isNull()
    out = out.withColumns({
        "new": F.when(missing, F.lit(1)).otherwise(F.col("new")),
        "d1_ln_fat_mod": F.when(missing, F.lit(0.0)).otherwise(F.col("d1_ln_fat_mod")),
    })
    return out.withColumn("age2", (F.col("age") * F.col("age")).cast("int"))


def firm_age_new(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Firm age, new-firm flag and new-firm-corrected turnover growth per firm-year."""
    labels = fast_growth_frame(deduped_panel(spark, folder), threshold,
                               extra=("founded_year", "balsheet_notfullyear"))
    return age_new_frame(labels).select("comp_id", "year", "age", "age2", "new", "d1_ln_fat_mod")


_AGE_NEW_CTES = """,
an0 AS (
  SELECT lab.comp_id, lab.year, lab.d1_ln_fat, r.balsheet_notfullyear AS bnf,
         CASE WHEN lab.year - r.founded_year < 0 THEN 0 ELSE lab.year - r.founded_year END AS age
  FROM lab LEFT JOIN r ON r.comp_id = lab.comp_id AND r.year = lab.year),
an1 AS (SELECT *, CASE WHEN age <= 1 THEN 1 WHEN age > 1 THEN 0 END AS new0 FROM an0),
an2 AS (SELECT *, CASE WHEN bnf IS NULL THEN NULL WHEN bnf = 1 THEN 1 ELSE new0 END AS new1 FROM an1),
an3 AS (
  SELECT *, CASE WHEN new1 = 1 THEN 0.0 WHEN new1 IS NULL THEN NULL ELSE d1_ln_fat END AS m0 FROM an2),
agenew AS (
  SELECT comp_id, year, age, CAST(age * age AS INTEGER) AS age2,
         CASE WHEN m0 IS NULL THEN 1 ELSE new1 END AS new,
         coalesce(m0, 0.0) AS d1_ln_fat_mod
  FROM an3)
"""

FIRM_AGE_NEW_SQL = "WITH " + _FAST_GROWTH_CTES + _AGE_NEW_CTES + """
SELECT comp_id, year, age, age2, new, d1_ln_fat_mod FROM agenew
"""


# --------------------------------------------------------------------------- ratio features

def ratio_feature_columns() -> list[str]:
    cols = ["comp_id", "year", "flag_asset_problem", "total_assets_bs", "tang_assets_bs"]
    for r in UNIT_RATIOS:
        cols += [r, f"{r}_flag_high", f"{r}_flag_error"]
    for r in SIGNED_RATIOS:
        cols += [r, f"{r}_flag_low", f"{r}_flag_high", f"{r}_flag_zero", f"{r}_quad"]
    return cols


def ratio_frame(panel: DataFrame) -> DataFrame:
    """P&L items over sales and balance-sheet items over total assets, clipped to fixed bounds with flags.

    One projection: every ratio, flag and clip is an expression of the same
    row, so the whole step is a single code-generated stage.
    """
    sales = F.when(F.col("sales") < 0, F.lit(1.0)).otherwise(F.col("sales"))
    problem = flag(F.col(ASSET_PARTS[0]) < 0)
    for part in ASSET_PARTS[1:]:
        problem = (problem.cast("boolean") | (F.col(part) < 0)).cast("int")
    floored = {p: F.when(F.col(p) < 0, F.lit(0.0)).otherwise(F.col(p)) for p in ASSET_PARTS}
    base = panel.withColumns({"sales": sales, "flag_asset_problem": problem})
    base = base.withColumns(floored)
    base = base.withColumn("total_assets_bs", F.col("intang_assets") + F.col("curr_assets") + F.col("fixed_assets"))
    ratios = {f"{i}_pl": try_ratio(i, "sales", on_zero="inf") for i in PL_ITEMS}
    ratios.update({f"{i}_bs": try_ratio(i, "total_assets_bs", on_zero="zero") for i in BS_ITEMS})
    base = base.withColumns(ratios)
    out = {}
    for r in UNIT_RATIOS:
        v = F.col(r)
        high = flag(v > 1)
        v1 = clip(v, hi=1.0)
        err = flag(v1 < 0)
        out[r] = clip(v1, lo=0.0)
        out[f"{r}_flag_high"] = high
        out[f"{r}_flag_error"] = err
    for r in SIGNED_RATIOS:
        v = F.col(r)
        c = clip(v, -1.0, 1.0)
        out[r] = c
        out[f"{r}_flag_low"] = flag(v < -1)
        out[f"{r}_flag_high"] = flag(v > 1)
        out[f"{r}_flag_zero"] = flag(c == 0)
        out[f"{r}_quad"] = c * c
    return base.withColumns(out)


def firm_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled P&L and balance-sheet ratios, clipped to fixed bounds, with flags for clipped values."""
    return ratio_frame(deduped_panel(spark, folder)).select(*ratio_feature_columns())


def _ratio_sql_select() -> str:
    parts = ["comp_id", "year", "flag_asset_problem", "total_assets_bs", "tang_assets_bs"]
    for r in UNIT_RATIOS:
        parts += [
            f"CASE WHEN {r} > 1 THEN 1.0 WHEN {r} < 0 THEN 0.0 ELSE {r} END AS {r}",
            f"CAST({r} > 1 AS INTEGER) AS {r}_flag_high",
            f"CAST({r} < 0 AS INTEGER) AS {r}_flag_error",
        ]
    for r in SIGNED_RATIOS:
        c = f"CASE WHEN {r} > 1 THEN 1.0 WHEN {r} < -1 THEN -1.0 ELSE {r} END"
        parts += [
            f"{c} AS {r}",
            f"CAST({r} < -1 AS INTEGER) AS {r}_flag_low",
            f"CAST({r} > 1 AS INTEGER) AS {r}_flag_high",
            f"CAST({c} = 0 AS INTEGER) AS {r}_flag_zero",
            f"({c}) * ({c}) AS {r}_quad",
        ]
    return ",\n  ".join(parts)


def _ratio_sql_ratios() -> str:
    parts = []
    for i in PL_ITEMS:
        parts.append(f"CASE WHEN sales = 0 AND {i} > 0 THEN 'Infinity'::DOUBLE "
                     f"WHEN sales = 0 AND {i} < 0 THEN '-Infinity'::DOUBLE "
                     f"WHEN sales = 0 THEN NULL ELSE {i} / sales END AS {i}_pl")
    for i in BS_ITEMS:
        parts.append(f"CASE WHEN total_assets_bs = 0 THEN 0.0 ELSE {i} / total_assets_bs END AS {i}_bs")
    return ",\n  ".join(parts)


_RATIO_CTES = """,
rb AS (
  SELECT comp_id, year, CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS sales,
         """ + ", ".join(PL_ITEMS) + """, curr_liab, liq_assets, share_eq, subscribed_cap, tang_assets,
         CAST(intang_assets < 0 OR curr_assets < 0 OR fixed_assets < 0 AS INTEGER) AS flag_asset_problem,
         CASE WHEN intang_assets < 0 THEN 0.0 ELSE intang_assets END AS intang_assets,
         CASE WHEN curr_assets < 0 THEN 0.0 ELSE curr_assets END AS curr_assets,
         CASE WHEN fixed_assets < 0 THEN 0.0 ELSE fixed_assets END AS fixed_assets
  FROM p),
rt AS (SELECT *, intang_assets + curr_assets + fixed_assets AS total_assets_bs FROM rb),
rr AS (SELECT comp_id, year, flag_asset_problem, total_assets_bs,
  """ + _ratio_sql_ratios() + """
  FROM rt),
ratios AS (SELECT
  """ + _ratio_sql_select() + """
  FROM rr)
"""

FIRM_RATIO_FEATURES_SQL = "WITH p AS (SELECT DISTINCT * FROM firm_panel)" + _RATIO_CTES + """
SELECT * FROM ratios
"""


def drop_constant_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns of the ratio features that never vary: n >= 2 non-NULL values, all equal."""
    from tabpredict.operators.clean import constant_columns
    feats = firm_ratio_features(spark, folder)
    flags = [c for c in feats.columns if "flag" in c]
    return constant_columns(feats, flags)


DROP_CONSTANT_FLAGS_SQL = "WITH p AS (SELECT DISTINCT * FROM firm_panel)" + _RATIO_CTES + """,
long AS (UNPIVOT (SELECT * FROM ratios) ON COLUMNS('flag') INTO NAME column_name VALUE v)
SELECT c.column_name, count(l.v) AS n, CAST(min(l.v) AS INTEGER) AS min, CAST(max(l.v) AS INTEGER) AS max,
       CASE WHEN count(l.v) >= 2 AND min(l.v) = max(l.v) THEN 1 ELSE 0 END AS dropped
FROM (SELECT DISTINCT column_name FROM (DESCRIBE SELECT * FROM ratios) d(column_name, t, a, b, c, e)
      WHERE column_name LIKE '%flag%') c
LEFT JOIN long l ON l.column_name = c.column_name
GROUP BY c.column_name
"""


# --------------------------------------------------------------------------- imputation

def ceo_age_impute(spark: SparkSession, folder: str, lo: float = 25.0, hi: float = 75.0,
                   young: float = 40.0) -> DataFrame:
    """Manager age clipped to [lo, hi] with never-NULL flags; gaps filled with the mean clipped age."""
    panel = deduped_panel(spark, folder)
    age = (F.col("year") - F.col("birth_year")).cast("double")
    out = panel.select("comp_id", "year", age.alias("_age"))
    out = out.withColumns({
        "flag_low_ceo_age": F.coalesce(F.col("_age") < lo, F.lit(False)).cast("int"),
        "flag_high_ceo_age": F.coalesce(F.col("_age") > hi, F.lit(False)).cast("int"),
        "flag_miss_ceo_age": F.col("_age").isNull().cast("int"),
        "_clipped": clip("_age", lo, hi),
    })
    mean = fit_means(out, ["_clipped"])["_clipped"]
    out = out.withColumn("ceo_age", F.coalesce(F.col("_clipped"), F.lit(mean).cast("double")))
    out = out.withColumn("ceo_young", F.coalesce(F.col("ceo_age") < young, F.lit(False)).cast("int"))
    return out.select("comp_id", "year", "ceo_age", "flag_low_ceo_age", "flag_high_ceo_age",
                      "flag_miss_ceo_age", "ceo_young")


CEO_AGE_IMPUTE_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel),
a AS (SELECT comp_id, year, CAST(year - birth_year AS DOUBLE) AS age FROM p),
c AS (
  SELECT comp_id, year,
         CASE WHEN age < 25 THEN 1 ELSE 0 END AS flag_low_ceo_age,
         CASE WHEN age > 75 THEN 1 ELSE 0 END AS flag_high_ceo_age,
         CASE WHEN age IS NULL THEN 1 ELSE 0 END AS flag_miss_ceo_age,
         CASE WHEN age > 75 THEN 75.0 WHEN age < 25 THEN 25.0 ELSE age END AS ac
  FROM a),
m AS (SELECT avg(ac) AS mu FROM c)
SELECT comp_id, year, coalesce(ac, mu) AS ceo_age, flag_low_ceo_age, flag_high_ceo_age, flag_miss_ceo_age,
       CASE WHEN coalesce(ac, mu) < 40 THEN 1 ELSE 0 END AS ceo_young
FROM c, m
"""


def labor_avg_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Average staff with gaps filled by the overall mean and flagged; foreign management indicator."""
    panel = deduped_panel(spark, folder).select("comp_id", "year", "labor_avg", "foreign")
    mean = fit_means(panel, ["labor_avg"])["labor_avg"]
    return panel.select(
        "comp_id", "year",
        F.coalesce(F.col("labor_avg"), F.lit(mean).cast("double")).alias("labor_avg_mod"),
        F.col("labor_avg").isNull().cast("int").alias("flag_miss_labor_avg"),
        flag(F.col("foreign") >= 0.5).alias("foreign_management"),
    )


LABOR_AVG_IMPUTE_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel),
m AS (SELECT avg(labor_avg) AS mu FROM p)
SELECT comp_id, year, coalesce(labor_avg, mu) AS labor_avg_mod,
       CASE WHEN labor_avg IS NULL THEN 1 ELSE 0 END AS flag_miss_labor_avg,
       CAST("foreign" >= 0.5 AS INTEGER) AS foreign_management
FROM p, m
"""


# --------------------------------------------------------------------------- industry

def industry_category(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-years and distinct firms per pooled industry category."""
    panel = deduped_panel(spark, folder).select("comp_id", industry_category_col().alias("ind2_cat"))
    return panel.groupBy("ind2_cat").agg(F.count(F.lit(1)).alias("firm_years"),
                                         F.countDistinct("comp_id").alias("firms"))


_IND2_SQL = """coalesce(
  CASE WHEN (CASE WHEN (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) < 26 THEN 20
                  ELSE (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) END) > 35
        AND (CASE WHEN (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) < 26 THEN 20
                  ELSE (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) END) < 55 THEN 40
       WHEN (CASE WHEN (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) < 26 THEN 20
                  ELSE (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) END) = 31 THEN 30
       ELSE (CASE WHEN (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) < 26 THEN 20
                  ELSE (CASE WHEN ind2 > 56 THEN 60 ELSE ind2 END) END) END, 99)"""

INDUSTRY_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel)
SELECT """ + _IND2_SQL + """ AS ind2_cat, count(*) AS firm_years, count(DISTINCT comp_id) AS firms
FROM p GROUP BY 1
"""


# --------------------------------------------------------------------------- turnover

def fixed_asset_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Sales over the mean of this and last year's fixed assets, the lag taken within the firm."""
    panel = deduped_panel(spark, folder).select("comp_id", "year", "sales", "fixed_assets")
    padded = complete_panel(panel, present_col=None)
    return padded.select("comp_id", "year", turnover_ratio("sales", "fixed_assets").alias("turnover"))


FIXED_ASSET_TURNOVER_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p),
g AS (
  SELECT f.comp_id, y.year, p.sales, p.fixed_assets AS fa
  FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year),
a AS (SELECT *, lag(fa) OVER (PARTITION BY comp_id ORDER BY year) AS fa_prev FROM g)
SELECT comp_id, year,
       CASE WHEN fa = 0 THEN 0.0 ELSE sales / nullif((fa + fa_prev) / 2, 0) END AS turnover
FROM a
"""


# --------------------------------------------------------------------------- growth sample

GROWTH_SAMPLE_COLUMNS = ["comp_id", "label", "sales_mil_log", "sales_mil_log_sq", "d1_ln_fat_mod",
                         "profit_loss_year_pl", "ind2_cat", "region_m", "urban_m"]


MONEY_ITEMS = ["curr_assets", "curr_liab", "extra_exp", "extra_inc", "extra_profit_loss", "fixed_assets", "inc_bef_tax",
               "intang_assets", "inventories", "liq_assets", "material_exp", "personnel_exp", "profit_loss_year", "sales",
               "share_eq", "subscribed_cap"]
STAFF_FEATURES = ["female", "ceo_age", "flag_high_ceo_age", "flag_low_ceo_age", "flag_miss_ceo_age", "ceo_count",
                  "labor_avg_mod", "flag_miss_labor_avg", "foreign_management"]
QUALITY_FEATURES = ["balsheet_flag", "balsheet_length", "balsheet_notfullyear"]


def growth_sample_rows(panel: DataFrame, year: int = 2012, threshold: float = 5.0, labelled: bool = True,
                       min_sales_mil: float = 0.001, max_sales_mil: float = 10.0) -> DataFrame:
    """One year's firms with complete key features and small to medium sales, with their label, age and growth.

    ``panel`` is the de-duplicated firm panel; without ``labelled`` firms whose next year is
    unknown stay too. Ratios are expressions of a
    single row and travel with it, so the panel is read and shuffled once: labels,
    age and growth come from windows over each firm's padded years.
    """
    carried = ("founded_year", "balsheet_notfullyear", "liq_assets_bs", "material_exp_pl", "profit_loss_year_pl",
               "foreign", "ind", "ind2", "region_m", "urban_m")
    ratios = ratio_frame(panel.withColumns({"_sales": F.col("sales"), "_fixed": F.col("fixed_assets")}))
    rows = ratios.select(*KEY, "exit_year", F.col("_sales").alias("sales"), F.col("_fixed").alias("fixed_assets"), *carried)
    joined = age_new_frame(fast_growth_frame(rows, threshold, extra=carried)).where(F.col("year") == year).withColumns({
        "sales_mil": F.col("sales") / 1e6, "sales_mil_log": safe_log("sales", scale=1e6, negative_to=1.0)})
    known = F.col("future_fast_growth").isNotNull() if labelled else F.lit(True)
    return joined.where(
        known & F.col("liq_assets_bs").isNotNull()
        & F.col("material_exp_pl").isNotNull() & F.col("foreign").isNotNull() & F.col("ind").isNotNull()
        & F.col("age").isNotNull() & F.col("region_m").isNotNull()
        & F.col("sales_mil").between(min_sales_mil, max_sales_mil)).withColumns({
            "label": F.col("future_fast_growth"), "sales_mil_log_sq": F.col("sales_mil_log") * F.col("sales_mil_log"),
            "ind2_cat": industry_category_col()})


def growth_sample_frame(panel: DataFrame, year: int = 2012, threshold: float = 5.0, labelled: bool = True) -> DataFrame:
    """The cross-section of one year on which growth models are fitted or, without ``labelled``, which they score."""
    return growth_sample_rows(panel, year, threshold, labelled).select(*GROWTH_SAMPLE_COLUMNS)


def growth_sample(spark: SparkSession, folder: str, year: int = 2012, threshold: float = 5.0) -> DataFrame:
    """The 2012 cross-section of firms with complete key features and sales of 1 thousand to 10 million.

    It is small beside the panel and stored once, as rankings and fits read it many times.
    """
    return growth_sample_frame(deduped_panel(spark, folder), year, threshold).checkpoint()


def staff_features(rows: DataFrame, lo: float = 25.0, hi: float = 75.0) -> DataFrame:
    """Adds manager age, staff and foreign management; gaps are filled with the means of ``rows`` and flagged."""
    age = (F.col("year") - F.col("birth_year")).cast("double")
    flagged = rows.withColumns({
        "flag_low_ceo_age": F.coalesce(age < lo, F.lit(False)).cast("int"),
        "flag_high_ceo_age": F.coalesce(age > hi, F.lit(False)).cast("int"),
        "flag_miss_ceo_age": age.isNull().cast("int"),
        "_ceo_clipped": clip(age, lo, hi),
        "flag_miss_labor_avg": F.col("labor_avg").isNull().cast("int"),
    })
    means = fit_means(flagged, ["_ceo_clipped", "labor_avg"])
    return flagged.withColumns({
        "ceo_age": F.coalesce(F.col("_ceo_clipped"), F.lit(means["_ceo_clipped"]).cast("double")),
        "labor_avg_mod": F.coalesce(F.col("labor_avg"), F.lit(means["labor_avg"]).cast("double")),
        "foreign_management": flag(F.col("foreign") >= 0.5),
    }).drop("_ceo_clipped")


def growth_predictors(spark: SparkSession, folder: str, year: int = 2012, threshold: float = 5.0) -> DataFrame:
    """The growth sample with every predictor: ratios and their flags, money items, staff, age, place and balance-sheet quality.

    Turnover growth is given as it is (``d1_ln_fat_mod``) and clipped to 1.5 log points
    either way (``d1_ln_fat_clip``) with its square and flags.
    """
    own = ["label", "sales_mil", "sales_mil_log", "sales_mil_log_sq", "d1_ln_fat_mod", "age", "age2", "new", "ind2_cat"]
    panel = deduped_panel(spark, folder)
    sample = growth_sample_rows(panel, year, threshold).select("comp_id", *own)
    items = ratio_frame(panel.where(F.col("year") == year))
    growth = F.col("d1_ln_fat_mod")
    rows = staff_features(sample.join(items, "comp_id").checkpoint()).withColumns({
        "d1_ln_fat_clip": clip(growth, -1.5, 1.5), "d1_ln_fat_clip_sq": F.pow(clip(growth, -1.5, 1.5), 2),
        "flag_low_d1_ln_fat": flag(growth < -1.5), "flag_high_d1_ln_fat": flag(growth > 1.5)})
    ratios = [c for c in ratio_feature_columns() if c not in KEY]
    return rows.select("comp_id", *own, "d1_ln_fat_clip", "d1_ln_fat_clip_sq", "flag_low_d1_ln_fat", "flag_high_d1_ln_fat",
                       *MONEY_ITEMS, *ratios, *STAFF_FEATURES, "region_m", "urban_m", *QUALITY_FEATURES)


GROWTH_SAMPLE_SQL = "WITH " + _FAST_GROWTH_CTES + _AGE_NEW_CTES + _RATIO_CTES.replace(
    "FROM p),\nrt AS", "FROM p WHERE year = 2012),\nrt AS") + """
SELECT lab.comp_id, lab.future_fast_growth AS label,
       CASE WHEN sg.s > 0 THEN ln(sg.s / 1e6) WHEN sg.s = 0 THEN 0.0 END AS sales_mil_log,
       power(CASE WHEN sg.s > 0 THEN ln(sg.s / 1e6) WHEN sg.s = 0 THEN 0.0 END, 2) AS sales_mil_log_sq,
       agenew.d1_ln_fat_mod, ratios.profit_loss_year_pl,
       """ + _IND2_SQL.replace("ind2", "p.ind2") + """ AS ind2_cat, p.region_m, p.urban_m
FROM lab
JOIN agenew ON agenew.comp_id = lab.comp_id AND agenew.year = lab.year
JOIN p ON p.comp_id = lab.comp_id AND p.year = lab.year
JOIN ratios ON ratios.comp_id = lab.comp_id AND ratios.year = lab.year
JOIN (SELECT comp_id, year, CASE WHEN sales < 0 THEN 1.0 ELSE sales END AS s FROM p) sg
  ON sg.comp_id = lab.comp_id AND sg.year = lab.year
WHERE lab.year = 2012 AND lab.future_fast_growth IS NOT NULL AND ratios.liq_assets_bs IS NOT NULL
  AND ratios.material_exp_pl IS NOT NULL AND p.foreign IS NOT NULL AND p.ind IS NOT NULL
  AND agenew.age IS NOT NULL AND p.region_m IS NOT NULL AND sg.s / 1e6 BETWEEN 0.001 AND 10
"""


# --------------------------------------------------------------------------- exit studies

def exit_by_industry(spark: SparkSession, folder: str, base_year: int = 2012) -> DataFrame:
    """Of firms alive in the base year: how many exited within two years, and mean clipped sales growth,
    by industry category."""
    panel = (deduped_panel(spark, folder).where(F.col("year") != 2016)
             .select("comp_id", "year", "sales", "ind2"))
    labelled = exit_labelled_panel(panel)
    log_sales = safe_log("sales", scale=1e6, negative_to=1.0)
    labelled = labelled.withColumn("_log_sales", log_sales)
    growth = F.col("_log_sales") - panel_lag("_log_sales")
    labelled = labelled.withColumn("growth", F.coalesce(clip(growth, -1.5, 1.5), F.lit(0.0)))
    base = labelled.where((F.col("year") == base_year) & (F.col("status_alive") == 1))
    base = base.withColumn("ind2_cat", industry_category_col())
    return base.groupBy("ind2_cat").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum("default").cast("long").alias("exited"),
        F.avg("growth").alias("mean_growth"),
    )


EXIT_BY_INDUSTRY_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel WHERE year <> 2016),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p),
g AS (
  SELECT f.comp_id, y.year, p.sales, p.ind2,
         CASE WHEN p.sales > 0 THEN 1 ELSE 0 END AS alive,
         CASE WHEN p.sales < 0 THEN ln(1.0 / 1e6) WHEN p.sales > 0 THEN ln(p.sales / 1e6)
              WHEN p.sales = 0 THEN 0.0 END AS ls
  FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year),
l AS (
  SELECT *, lead(alive, 2) OVER w AS ahead, ls - lag(ls) OVER w AS d1
  FROM g WINDOW w AS (PARTITION BY comp_id ORDER BY year))
SELECT """ + _IND2_SQL + """ AS ind2_cat, count(*) AS active,
       CAST(sum(CASE WHEN ahead IS NULL THEN NULL WHEN ahead = 0 THEN 1 ELSE 0 END) AS BIGINT) AS exited,
       avg(coalesce(CASE WHEN d1 > 1.5 THEN 1.5 WHEN d1 < -1.5 THEN -1.5 ELSE d1 END, 0.0)) AS mean_growth
FROM l WHERE year = 2012 AND alive = 1
GROUP BY 1
"""


def exit_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Two-year exit rate of alive firms by year and industry category of the firm-year's row."""
    panel = deduped_panel(spark, folder).where(F.col("year") != 2016).select("comp_id", "year", "sales", "ind2")
    labelled = exit_labelled_panel(panel).where((F.col("year") <= 2013) & (F.col("status_alive") == 1))
    labelled = labelled.withColumn("ind2_cat", industry_category_col())
    out = labelled.groupBy("year", "ind2_cat").agg(F.count(F.lit(1)).alias("alive"),
                                                   F.sum("default").cast("long").alias("exits"))
    return out.withColumn("exit_rate", F.col("exits") / F.col("alive"))


EXIT_RATE_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel WHERE year <> 2016),
f AS (SELECT DISTINCT comp_id FROM p),
y AS (SELECT DISTINCT year FROM p),
g AS (
  SELECT f.comp_id, y.year, p.ind2, CASE WHEN p.sales > 0 THEN 1 ELSE 0 END AS alive
  FROM f CROSS JOIN y LEFT JOIN p ON p.comp_id = f.comp_id AND p.year = y.year),
l AS (SELECT *, lead(alive, 2) OVER (PARTITION BY comp_id ORDER BY year) AS ahead FROM g)
SELECT year, """ + _IND2_SQL + """ AS ind2_cat, count(*) AS alive,
       CAST(sum(CASE WHEN ahead IS NULL THEN NULL WHEN ahead = 0 THEN 1 ELSE 0 END) AS BIGINT) AS exits,
       sum(CASE WHEN ahead IS NULL THEN NULL WHEN ahead = 0 THEN 1 ELSE 0 END) / count(*) AS exit_rate
FROM l WHERE year <= 2013 AND alive = 1
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- column selection

def drop_sparse_columns(spark: SparkSession, folder: str, max_missing: float = 0.9) -> DataFrame:
    """Per column of the stored panel: missing share, and whether it exceeds ``max_missing``."""
    from tabpredict.operators.profile import missing_shares
    shares = missing_shares(read_table(spark, folder, "firm_panel"))
    keep_always = F.col("column_name").isin(*KEY)
    return shares.select(
        "column_name", "missing_share",
        F.when(keep_always, F.lit(0)).otherwise((F.col("missing_share") > max_missing).cast("int")).alias("dropped"))


DROP_SPARSE_COLUMNS_SQL = """
WITH long AS (
  UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM firm_panel) ON COLUMNS(*) INTO NAME column_name VALUE v),
cnt AS (SELECT count(*) AS n FROM firm_panel),
nn AS (SELECT column_name, count(*) AS present FROM long GROUP BY 1),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM firm_panel) d(column_name, t, a, b, c, e))
SELECT cols.column_name, 1 - coalesce(nn.present, 0) / cnt.n AS missing_share,
       CASE WHEN cols.column_name IN ('comp_id', 'year') THEN 0
            WHEN 1 - coalesce(nn.present, 0) / cnt.n > 0.9 THEN 1 ELSE 0 END AS dropped
FROM cols LEFT JOIN nn ON nn.column_name = cols.column_name, cnt
"""


def firm_cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each entry cohort of firms still in business in every later year.

    A firm is in business from its first to its last year with sales above 0. Only
    counts per (entry, end) year leave the panel; the cohorts are then compared
    with the panel's years, both as short as the calendar.
    """
    panel = read_table(spark, folder, "firm_panel").where(F.col("year") != 2016)
    spans = panel.where("sales > 0").groupBy("comp_id").agg(F.min("year").alias("entry"), F.max("year").alias("end"))
    cohorts = spans.groupBy("entry", "end").agg(F.count(F.lit(1)).alias("n"))
    years = panel.select("year").distinct()
    return (years.join(cohorts, F.col("year") >= F.col("entry")).groupBy("entry", "year")
            .agg(F.sum("n").alias("firms"), F.coalesce(F.sum(F.when(F.col("end") >= F.col("year"), F.col("n"))), F.lit(0)).alias("surviving"))
            .withColumn("share", F.col("surviving") / F.col("firms")))


FIRM_COHORT_SURVIVAL_SQL = """
WITH p AS (SELECT * FROM firm_panel WHERE year <> 2016),
s AS (SELECT comp_id, min(year) AS entry, max(year) AS last FROM p WHERE sales > 0 GROUP BY 1),
y AS (SELECT DISTINCT year FROM p)
SELECT entry, year, count(*) AS firms, count(*) FILTER (last >= year) AS surviving, count(*) FILTER (last >= year) / count(*) AS share
FROM s JOIN y ON year >= entry GROUP BY entry, year
"""


def industry_sales_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each industry's yearly change in sales, split by the firms that entered, grew, shrank, paused and left it.

    A firm counts in an industry in the years in which it reports positive sales there, so one that changes its
    industry leaves the first and enters the second. The five parts add up to ``sales_now - sales_before``.
    """
    panel = deduped_panel(spark, folder).where(F.col("year") != 2016).select(*KEY, "sales", industry_category_col().alias("ind2_cat"))
    years = sorted(r[0] for r in panel.select("year").distinct().collect())
    history = Window.partitionBy("comp_id", "ind2_cat").orderBy("year")
    active = panel.where(F.col("sales") > 0).withColumns({
        "since": F.col("year") - F.lag("year").over(history), "change": F.col("sales") - F.lag("sales").over(history),
        "until": F.lead("year").over(history) - F.col("year")})

    def total(condition: str, value: str = "sales"):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.expr(value))), F.lit(0.0))

    sums = active.groupBy("ind2_cat", "year").agg(
        F.sum("sales").alias("sales"), total("since IS NULL").alias("entered"), total("until IS NULL").alias("departed"),
        total("since = 1 AND change > 0", "change").alias("grew"), total("since = 1 AND change < 0", "change").alias("shrank"),
        total("since > 1").alias("back"), total("until > 1").alias("away"))
    # What a year's firms sold counts as "now" in that year and as "before" in the next.
    both = sums.select("ind2_cat", F.expr("""inline(array(
        struct(year, 0D AS sales_before, sales AS sales_now, entered, 0D AS departed, grew, shrank, back AS paused),
        struct(year + 1 AS year, sales AS sales_before, 0D AS sales_now, 0D AS entered, -departed AS departed, 0D AS grew, 0D AS shrank,
               -away AS paused)))"""))
    parts = ("sales_before", "sales_now", "entered", "departed", "grew", "shrank", "paused")
    return both.where(F.col("year").isin(years[1:])).groupBy("ind2_cat", "year").agg(*[F.sum(c).alias(c) for c in parts])


INDUSTRY_SALES_FLOWS_SQL = """
WITH p AS (
  SELECT DISTINCT comp_id, year, sales, CASE WHEN ind2 IS NULL THEN 99 WHEN ind2 > 56 THEN 60 WHEN ind2 < 26 THEN 20
         WHEN ind2 > 35 AND ind2 < 55 THEN 40 WHEN ind2 = 31 THEN 30 ELSE ind2 END AS ind2_cat
  FROM firm_panel WHERE year <> 2016),
a AS (SELECT * FROM p WHERE sales > 0),
life AS (SELECT comp_id, ind2_cat, min(year) AS first, max(year) AS last FROM a GROUP BY 1, 2),
g AS (SELECT l.*, y.year, coalesce(b.sales, 0) AS before, coalesce(n.sales, 0) AS now
      FROM life l CROSS JOIN (SELECT DISTINCT year FROM p WHERE year > (SELECT min(year) FROM p)) y
      LEFT JOIN a n ON n.comp_id = l.comp_id AND n.ind2_cat = l.ind2_cat AND n.year = y.year
      LEFT JOIN a b ON b.comp_id = l.comp_id AND b.ind2_cat = l.ind2_cat AND b.year = y.year - 1)
SELECT CAST(ind2_cat AS INTEGER) AS ind2_cat, year, sum(before) AS sales_before, sum(now) AS sales_now,
       sum(CASE WHEN year = first THEN now ELSE 0 END) AS entered, sum(CASE WHEN year - 1 = last THEN -before ELSE 0 END) AS departed,
       sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS grew,
       sum(CASE WHEN now > 0 AND now < before THEN now - before ELSE 0 END) AS shrank,
       sum(CASE WHEN before = 0 AND now > 0 AND year > first THEN now WHEN now = 0 AND before > 0 AND year - 1 < last THEN -before ELSE 0 END)
         AS paused
FROM g GROUP BY 1, 2 HAVING sum(before) + sum(now) > 0
"""
