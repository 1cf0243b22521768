"""Incremental ingestion jobs: survey files into the cleaned wage sample, listing scrapes into
per-district counts and a latest-state table, and firm-year deliveries into the panel.

Each job reads its input as a Structured Streaming file source with a
declared schema and keeps its progress in a checkpoint folder below the
shared ``spark.checkpoint.dir``; every sink write is idempotent per batch,
so a restart that replays a batch changes nothing. The functions taking
``(spark, folder)`` run the stream over everything available and return the
resulting table; the ``*_into`` functions take explicit input, output and
checkpoint locations for a long-running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.plans.listing import price_col
from tabpredict.plans.wage import SAMPLE_COLUMNS, SAMPLE_FILTERS, SAMPLE_RENAMES
from tabpredict.session import scratch_path, store_report
from tabpredict.sources.tables import FIRM_PANEL_SCHEMA, LISTINGS_SCHEMA, SURVEY_PEOPLE_SCHEMA
from tabpredict.streaming.keyed import file_stream, hash_bucket, path_exists, read_keyed, run_to_end, upsert

STREAM_COLUMNS = ["x", "hhid", "stfips", "earnwke", "uhours", "age", "occ2012", "class"]
LATE_AFTER_DAYS = 5
LATEST_STATE_COLUMNS = ["id", "snapshot_date", "last_scraped", "price", "accommodates", "room_type",
                        "property_type", "neighbourhood_cleansed"]
LISTING_BUCKETS = 64


# --------------------------------------------------------------------------- wage sample

def failed_rule():
    """The first sample rule a raw survey row fails, in order, or NULL when it passes all."""
    out = F.lit(None).cast("string")
    for name, rule in reversed(SAMPLE_FILTERS):
        out = F.when(~F.coalesce(rule(), F.lit(False)), F.lit(name)).otherwise(out)
    return out


def wage_sample_into(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                     checkpoint: str) -> None:
    """Append arriving survey rows to the cleaned sample; failed rows go to quarantine with their rule.

    Each batch is written to its own ``batch=<id>`` folder in overwrite
    mode, so a replayed batch replaces its earlier attempt.
    """
    stream = file_stream(spark, source, "survey_people", SURVEY_PEOPLE_SCHEMA).withColumn("_rule", failed_rule())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean = batch.where(F.col("_rule").isNull()).withColumnsRenamed(SAMPLE_RENAMES).select(*SAMPLE_COLUMNS)
        clean.write.mode("overwrite").parquet(f"{clean_path}/batch={batch_id}")
        bad = batch.where(F.col("_rule").isNotNull()).select("x", F.col("_rule").alias("rule"))
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    run_to_end(stream, checkpoint, on_batch)


def wage_sample_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wage sample built by streaming the survey files, restricted to the key columns."""
    root = scratch_path(spark, "wage-sample-stream")
    wage_sample_into(spark, folder, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/clean"):
        return spark.createDataFrame([], "x bigint, hhid bigint, stfips string, earnwke double, uhours int, age int, "
                                         "occ2012 int, class string")
    return spark.read.parquet(f"{root}/clean").select(*STREAM_COLUMNS)


def quarantine_counts(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rows held back per failed rule; a rule that holds back nothing counts 0."""
    rules = spark.createDataFrame([(name,) for name, _ in SAMPLE_FILTERS], "rule string")
    held = (spark.read.schema("x long, rule string").parquet(quarantine_path) if path_exists(spark, quarantine_path)
            else spark.createDataFrame([], "x long, rule string")).groupBy("rule").count()
    return rules.join(held, "rule", "left").select("rule", F.coalesce("count", F.lit(0)).cast("long").alias("rows"))


def wage_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows held back while streaming into the wage sample, by the first rule they fail."""
    root = scratch_path(spark, "wage-quarantine")
    wage_sample_into(spark, folder, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    return quarantine_counts(spark, f"{root}/quarantine")


WAGE_QUARANTINE_REPORT_SQL = """
WITH failed AS (
  SELECT CASE WHEN coalesce(uhourse, 0) = 0 THEN 'hours' WHEN coalesce(earnwke, 0) = 0 THEN 'earnings'
              WHEN age IS NULL OR age NOT BETWEEN 16 AND 64 THEN 'age' END AS rule FROM survey_people)
SELECT r.rule, count(failed.rule) AS rows
FROM (VALUES ('hours'), ('earnings'), ('age')) r(rule) LEFT JOIN failed ON failed.rule = r.rule GROUP BY r.rule
"""


# --------------------------------------------------------------------------- listing scrapes

def merge_rows(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """All rows seen so far, exact copies once."""
    return (incoming if existing is None else incoming.unionByName(existing)).distinct()


def scraped_rows_into(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> None:
    """Keep every distinct row of a listing stream in a table keyed by listing and scrape.

    No row is too late: scrapes may arrive in any order and a row at any time
    after its scrape. A replayed batch changes nothing.
    """
    stream = file_stream(spark, source, "listings", LISTINGS_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", hash_bucket(["id", "snapshot_date"], LISTING_BUCKETS))
        upsert(spark, table_path, keyed, "bucket", merge_rows)

    run_to_end(stream, checkpoint, on_batch)


def scrape_counts(rows: DataFrame) -> DataFrame:
    """Per (scrape, district): rows, late rows, priced rows and the sum of prices."""
    late = F.col("last_scraped") >= F.col("snapshot_date").cast("timestamp") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    price = price_col()
    return rows.groupBy("snapshot_date", "neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.count(price).alias("priced"), F.sum(price).alias("price_sum"))


def listing_scrape_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Listings counted and priced per scrape and district, read as a stream that admits late rows."""
    root = scratch_path(spark, "listing-scrape-stream")
    scraped_rows_into(spark, folder, f"{root}/table", f"{root}/checkpoint")
    rows = read_keyed(spark, f"{root}/table")
    return scrape_counts(spark.createDataFrame([], LISTINGS_SCHEMA) if rows is None else rows)


def merge_latest(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Per listing: the newest row (snapshot date, then scrape time, then the greatest price text) and
    the set of snapshot dates seen so far."""
    rows = incoming.select(*LATEST_STATE_COLUMNS, F.array(F.col("snapshot_date")).alias("dates"), "bucket")
    if existing is not None:
        rows = rows.unionByName(existing.select(*LATEST_STATE_COLUMNS, "dates", "bucket"))
    order = F.struct("snapshot_date", "last_scraped", "price")
    best = F.max_by(F.struct(*LATEST_STATE_COLUMNS), order)
    merged = rows.groupBy("bucket", "id").agg(best.alias("r"), F.array_sort(F.array_distinct(
        F.flatten(F.collect_list("dates")))).alias("dates"))
    return merged.select("r.*", "dates", "bucket")


def latest_state_into(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> None:
    """Upsert every arriving scrape into the latest-state table keyed by listing id.

    The table is partitioned by a hash bucket of the id; a batch rewrites only
    the buckets its listings fall in, and replaying a batch changes nothing.
    """
    stream = file_stream(spark, source, "listings", LISTINGS_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table_path, batch.withColumn("bucket", hash_bucket(["id"], LISTING_BUCKETS)), "bucket",
               merge_latest)

    run_to_end(stream, checkpoint, on_batch)


def latest_state_table(table: DataFrame) -> DataFrame:
    return table.select(*LATEST_STATE_COLUMNS, F.size("dates").cast("int").alias("seen"))


def listing_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent scraped row of every listing, with the number of scrapes it appeared in."""
    root = scratch_path(spark, "listing-latest-state")
    latest_state_into(spark, folder, f"{root}/table", f"{root}/checkpoint")
    rows = read_keyed(spark, f"{root}/table")
    if rows is None:
        rows = merge_latest(spark.createDataFrame([], LISTINGS_SCHEMA).withColumn("bucket", F.lit(0)), None)
    return latest_state_table(rows)


# --------------------------------------------------------------------------- firm panel

FIRM_KEY = ["comp_id", "year"]
FIRM_COLUMNS = [f.name for f in FIRM_PANEL_SCHEMA.fields]
DUPLICATE_COUNTS = ["incoming", "repeated_in_batch", "already_stored"]
ARRIVAL = "_arrival"


def merge_panel(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Per (firm, year): the incoming row that arrived last if there is one (exact copies collapse), else the stored row."""
    rows = incoming.select(*FIRM_COLUMNS, F.lit(1).alias("_batch"), ARRIVAL)
    if existing is not None:
        rows = rows.unionByName(existing.select(*FIRM_COLUMNS, F.lit(0).alias("_batch")), allowMissingColumns=True)
    best = F.max_by(F.struct(*FIRM_COLUMNS), F.struct("_batch", ARRIVAL))
    return rows.groupBy(*FIRM_KEY).agg(best.alias("r")).select("r.*")


def duplicate_counts(incoming: DataFrame, existing: DataFrame | None) -> dict[str, int]:
    """Incoming rows that repeat another incoming row exactly, and rows already stored identically."""
    hashed = incoming.select(*FIRM_KEY, F.xxhash64(*FIRM_COLUMNS).alias("_h"))
    stats = hashed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(*FIRM_KEY, "_h").alias("d")).first()
    stored = 0
    if existing is not None:
        have = existing.select(*FIRM_KEY, F.xxhash64(*FIRM_COLUMNS).alias("_h"))
        stored = hashed.dropDuplicates().join(have, on=[*FIRM_KEY, "_h"], how="left_semi").count()
    return {"incoming": stats["n"], "repeated_in_batch": stats["n"] - stats["d"], "already_stored": stored}


def upsert_panel_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> dict[str, int]:
    """Merge a batch of firm-year rows; the later delivery wins. Returns the duplicate report.

    A batch of several deliveries has the time of each row's arrival in the column ``_arrival``.
    """
    arrival = F.col(ARRIVAL) if ARRIVAL in batch.columns else F.lit(None).cast("timestamp").alias(ARRIVAL)
    batch = batch.select(*FIRM_COLUMNS, arrival).persist()
    years = [r[0] for r in batch.select("year").distinct().collect()]
    report = duplicate_counts(batch, read_keyed(spark, table_path, years))
    upsert(spark, table_path, batch, "year", lambda inc, ex: merge_panel(inc, ex).select(*FIRM_COLUMNS))
    batch.unpersist()
    return report


def panel_upsert_into(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> list[dict[str, int]]:
    """Stream arriving firm-panel files into the keyed panel table (partitioned by year).

    All waiting files are merged at once, so each year is written once however many files there are.
    """
    reports: list[dict[str, int]] = []
    stream = file_stream(spark, source, "firm_panel", FIRM_PANEL_SCHEMA).withColumn(ARRIVAL, F.col("_metadata.file_modification_time"))
    run_to_end(stream, checkpoint, lambda b, i: reports.append(upsert_panel_batch(spark, table_path, b)))
    return reports


def firm_panel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The firm panel merged into a table keyed by firm and year, one row per key.

    Repeated rows of each batch are counted in the report ``firm_panel_upsert``.
    """
    root = scratch_path(spark, "firm-panel-upsert")
    counts = [tuple(r[c] for c in DUPLICATE_COUNTS) for r in panel_upsert_into(spark, folder, f"{root}/table", f"{root}/checkpoint")]
    store_report(spark, "firm_panel_upsert", spark.createDataFrame(counts, ", ".join(f"{c} long" for c in DUPLICATE_COUNTS)))
    rows = read_keyed(spark, f"{root}/table")
    return (spark.createDataFrame([], FIRM_PANEL_SCHEMA) if rows is None else rows).select(*FIRM_COLUMNS)


# --------------------------------------------------------------------------- SQL statements of the results

WAGE_SAMPLE_STREAM_SQL = """
SELECT x, hhid, stfips, earnwke, uhourse AS uhours, age, occ2012, class94 AS class
FROM survey_people
WHERE uhourse IS NOT NULL AND uhourse <> 0 AND earnwke IS NOT NULL AND earnwke <> 0 AND age BETWEEN 16 AND 64
"""

LISTING_SCRAPE_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings),
p AS (SELECT *, TRY_CAST(nullif(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price_numeric FROM d)
SELECT snapshot_date, neighbourhood_cleansed, count(*) AS rows,
       count_if(last_scraped >= CAST(snapshot_date AS TIMESTAMP) + INTERVAL 5 DAY) AS late_rows,
       count(price_numeric) AS priced, sum(price_numeric) AS price_sum
FROM p GROUP BY 1, 2
"""

LISTING_LATEST_STATE_SQL = """
WITH d AS (SELECT DISTINCT id, snapshot_date, last_scraped, price, accommodates, room_type, property_type,
                           neighbourhood_cleansed FROM listings),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, last_scraped DESC,
                                   price DESC NULLS LAST) AS rn FROM d),
s AS (SELECT id, CAST(count(DISTINCT snapshot_date) AS INTEGER) AS seen FROM listings GROUP BY id)
SELECT r.id, snapshot_date, last_scraped, price, accommodates, room_type, property_type, neighbourhood_cleansed, seen
FROM r JOIN s ON s.id = r.id WHERE rn = 1
"""

FIRM_PANEL_UPSERT_SQL = "SELECT DISTINCT * FROM firm_panel"
