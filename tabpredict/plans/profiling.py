"""Profiling jobs over the raw tables: what is missing, repeated, out of range, and how values spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.operators import profile
from tabpredict.operators.clean import category_level_table
from tabpredict.operators.panel import dedupe_rows
from tabpredict.sources.tables import read_table

PROFILED_TABLES = ["survey_people", "state_wages", "listings", "firm_panel"]
NATURAL_KEYS = {"survey_people": ["x"], "listings": ["id", "snapshot_date"], "firm_panel": ["comp_id", "year"]}


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL values in every column of every input table, duplicates counted as stored."""
    parts = [profile.missing_shares(read_table(spark, folder, t), table_name=t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rows", "missing", "missing_share")


def _missing_sql(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, column_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM {t}) - coalesce(nn.c, 0) AS missing,
       ((SELECT count(*) FROM {t}) - coalesce(nn.c, 0)) / (SELECT count(*) FROM {t}) AS missing_share
FROM (SELECT column_name FROM (DESCRIBE SELECT * FROM {t}) d(column_name, a, b, c, e, f)) cols
LEFT JOIN (SELECT column_name AS cn, count(*) AS c FROM
  (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY 1) nn
  ON nn.cn = cols.column_name"""


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(_missing_sql(t) for t in PROFILED_TABLES)


def firm_numeric_columns(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, exclude=("comp_id",))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, exact interpolated quartiles, mean, maximum and missing count of each numeric panel column."""
    panel = read_table(spark, folder, "firm_panel")
    return profile.numeric_summary(panel, firm_numeric_columns(panel), exact=True)


NUMERIC_SUMMARY_SQL = """
WITH long AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c <> 'comp_id' AND c NOT IN ('gender', 'region_m'))::DOUBLE FROM firm_panel)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM firm_panel) d(column_name, t, a, b, c, e)
         WHERE t IN ('DOUBLE', 'INTEGER', 'BIGINT') AND column_name <> 'comp_id'),
st AS (
  SELECT column_name, count(value) AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, avg(value) AS mean,
         max(value) AS max
  FROM long GROUP BY 1)
SELECT cols.column_name, coalesce(st.n, 0) AS n, (SELECT count(*) FROM firm_panel) - coalesce(st.n, 0) AS missing,
       st.min, st.q1, st.median, st.q3, st.mean, st.max
FROM cols LEFT JOIN st ON st.column_name = cols.column_name
"""


def approx_numeric_summary(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from a sketch whose rank error is at most n / accuracy."""
    panel = read_table(spark, folder, "firm_panel")
    return profile.numeric_summary(panel, firm_numeric_columns(panel), exact=False, accuracy=accuracy)


def describe_column(spark: SparkSession, folder: str, column: str = "sales") -> DataFrame:
    """Detailed description of one numeric column of the de-duplicated firm panel."""
    panel = dedupe_rows(read_table(spark, folder, "firm_panel"), ["comp_id", "year"])
    return profile.describe_column(panel, column)


DESCRIBE_COLUMN_SQL = """
WITH p AS (SELECT DISTINCT * FROM firm_panel),
v AS (SELECT sales AS x FROM p WHERE sales IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS k, count(*) OVER () AS n FROM v),
d AS (SELECT DISTINCT x FROM v)
SELECT 'sales' AS column_name, (SELECT count(*) FROM v) AS n,
       (SELECT count(*) FROM p WHERE sales IS NULL) AS missing, (SELECT count(*) FROM d) AS "distinct",
       (SELECT avg(x) FROM v) AS mean,
       (SELECT CASE WHEN max(n) >= 2 THEN 2 * sum(x * (2 * k - n - 1)) / (max(n) * (max(n) - 1)) END FROM r) AS gmd,
       (SELECT quantile_cont(x, 0.05) FROM v) AS p05, (SELECT quantile_cont(x, 0.10) FROM v) AS p10,
       (SELECT quantile_cont(x, 0.25) FROM v) AS p25, (SELECT quantile_cont(x, 0.50) FROM v) AS p50,
       (SELECT quantile_cont(x, 0.75) FROM v) AS p75, (SELECT quantile_cont(x, 0.90) FROM v) AS p90,
       (SELECT quantile_cont(x, 0.95) FROM v) AS p95,
       (SELECT list(x ORDER BY x) FROM (SELECT x FROM d ORDER BY x LIMIT 5)) AS lowest,
       (SELECT list(x ORDER BY x) FROM (SELECT x FROM d ORDER BY x DESC LIMIT 5)) AS highest
"""


def frequency_table(spark: SparkSession, folder: str, column: str = "class94", group: str | None = "intmonth") -> DataFrame:
    """Count and share of each value of a survey column within each group."""
    people = read_table(spark, folder, "survey_people")
    out = profile.frequency_table(people, column, by=group)
    grp = F.col(group).cast("string") if group else F.lit(None).cast("string")
    return out.select(grp.alias("grp"), F.col(column).cast("string").alias("value"), "n", "share")


FREQUENCY_TABLE_SQL = """
WITH c AS (SELECT intmonth AS grp, class94 AS value, count(*) AS n FROM survey_people
           WHERE class94 IS NOT NULL GROUP BY 1, 2)
SELECT grp, value, n, n / sum(n) OVER (PARTITION BY grp) AS share FROM c
"""


def crosstab(spark: SparkSession, folder: str, row: str = "unionmme", col: str = "unioncov") -> DataFrame:
    """Union membership against union coverage, every pair of observed levels, empty cells as 0."""
    return profile.crosstab_counts(read_table(spark, folder, "survey_people"), row, col)


CROSSTAB_SQL = """
WITH r AS (SELECT DISTINCT unionmme FROM survey_people WHERE unionmme IS NOT NULL),
c AS (SELECT DISTINCT unioncov FROM survey_people WHERE unioncov IS NOT NULL),
n AS (SELECT unionmme, unioncov, count(*) AS n FROM survey_people
      WHERE unionmme IS NOT NULL AND unioncov IS NOT NULL GROUP BY 1, 2)
SELECT r.unionmme, c.unioncov, coalesce(n.n, 0) AS n
FROM r CROSS JOIN c LEFT JOIN n ON n.unionmme = r.unionmme AND n.unioncov = c.unioncov
"""

RANGE_COLUMNS = ["sales", "fixed_assets", "inc_bef_tax", "share_eq"]


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values below zero and at zero in key panel columns, with missing values counted apart."""
    panel = read_table(spark, folder, "firm_panel")
    rules = {c: {"below_zero": F.col(c) < 0, "zero": F.col(c) == 0} for c in RANGE_COLUMNS}
    return profile.range_rule_counts(panel, rules)


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{r}' AS rule, count_if({c} {op} 0) AS n, count_if({c} IS NULL) AS missing,
       count(*) AS rows, count_if({c} {op} 0) / count(*) AS share FROM firm_panel"""
    for c in RANGE_COLUMNS for r, op in (("below_zero", "<"), ("zero", "=")))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows and repeated natural keys in each table, before cleaning."""
    parts = [profile.duplicate_counts(read_table(spark, folder, t), k, t) for t, k in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS key_groups,
       (SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys"""
    for t, k in NATURAL_KEYS.items())


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered levels of the growth sample's factors after dropping unused ones; position 0 is the baseline."""
    from tabpredict.plans.firm import growth_sample
    return category_level_table(growth_sample(spark, folder), ["ind2_cat", "urban_m", "region_m"])
