"""Reading the study tables and writing results.

Tables are Parquet files ``<folder>/<name>.parquet``. Reads declare no schema
by default (Parquet carries one); CSV reads take an explicit ``StructType`` so
types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.session import scratch_path

SURVEY_PEOPLE_SCHEMA = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("hhid", T.LongType()),
    T.StructField("intmonth", T.StringType()),
    T.StructField("stfips", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("earnwke", T.DoubleType()),
    T.StructField("uhourse", T.IntegerType()),
    T.StructField("grade92", T.IntegerType()),
    T.StructField("race", T.IntegerType()),
    T.StructField("ethnic", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("marital", T.IntegerType()),
    T.StructField("ownchild", T.IntegerType()),
    T.StructField("chldpres", T.IntegerType()),
    T.StructField("prcitshp", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("ind02", T.StringType()),
    T.StructField("occ2012", T.IntegerType()),
    T.StructField("class94", T.StringType()),
    T.StructField("unionmme", T.StringType()),
    T.StructField("unioncov", T.StringType()),
    T.StructField("lfsr94", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("last_scraped", T.TimestampType()),
    T.StructField("price", T.StringType()),
    T.StructField("accommodates", T.IntegerType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("neighbourhood_cleansed", T.StringType()),
    T.StructField("neighbourhood_group_cleansed", T.StringType()),
    T.StructField("bathrooms", T.StringType()),
    T.StructField("bathrooms_text", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("beds", T.IntegerType()),
    T.StructField("amenities", T.StringType()),
    T.StructField("calendar_updated", T.StringType()),
    T.StructField("license", T.StringType()),
])

_FIRM_DOUBLES = [
    "sales", "extra_exp", "extra_inc", "extra_profit_loss", "inc_bef_tax", "inventories", "material_exp",
    "profit_loss_year", "personnel_exp", "intang_assets", "curr_liab", "fixed_assets", "liq_assets",
    "curr_assets", "share_eq", "subscribed_cap", "tang_assets", "cogs", "finished_prod", "net_dom_sales",
    "net_exp_sales", "wages", "d",
]
FIRM_PANEL_SCHEMA = T.StructType(
    [T.StructField("comp_id", T.LongType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in _FIRM_DOUBLES]
    + [T.StructField(c, T.IntegerType()) for c in ("founded_year", "exit_year", "birth_year", "ind", "ind2")]
    + [T.StructField(c, T.DoubleType()) for c in ("foreign", "female", "ceo_count", "labor_avg")]
    + [T.StructField("gender", T.StringType()), T.StructField("region_m", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in
       ("urban_m", "balsheet_flag", "balsheet_length", "balsheet_notfullyear")]
)

STATE_WAGES_SCHEMA = T.StructType([
    T.StructField("stfips", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("census_code", T.StringType()),
    T.StructField("min_wage", T.DoubleType()),
])

SCHEMAS = {
    "survey_people": SURVEY_PEOPLE_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "firm_panel": FIRM_PANEL_SCHEMA,
    "state_wages": STATE_WAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections on it reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, na: str = "NA",
             blank_is_null: bool = False, multiline: bool = False) -> DataFrame:
    """Header CSV with the study's conventions: ``NA`` is missing, quotes escape quotes.

    ``blank_is_null`` turns empty text fields into NULL (otherwise an empty quoted field stays ``''``). ``multiline`` is opt-in because it stops file splitting.
    """
    reader = (spark.read.option("header", True).option("nullValue", na).option("escape", '"')
              .option("multiLine", multiline))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    found = reader.option("emptyValue", "").csv(path)
    if not blank_is_null:
        return found
    return found.select(*[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).alias(f.name)
                          if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in found.schema])


def write_csv(df: DataFrame, path: str, na: str = "NA", mode: str = "overwrite") -> None:
    """Write with the same options ``read_csv`` reads back."""
    (df.write.mode(mode).option("header", True).option("nullValue", na).option("escape", '"')
     .option("emptyValue", '""').csv(path))


_EXACT_CSV = {"header": True, "escape": '"', "nullValue": r"\N", "emptyValue": "", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
#: Characters a text field may hold that would end a line or be taken for the NULL mark, and how they are written.
_ESCAPES = (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\0"))


def write_exact_csv(df: DataFrame, path: str) -> None:
    r"""Write every value so that :func:`read_exact_csv` returns it unchanged.

    NULL is ``\N``. Backslashes, line breaks and NUL characters in text are written
    as ``\\``, ``\n``, ``\r`` and ``\0``, so each row is one line and large files can be split.
    """
    def written(name: str) -> F.Column:
        out = F.col(f"`{name}`")
        for plain, mark in _ESCAPES:
            out = F.replace(out, F.lit(plain), F.lit(mark))
        return out.alias(name)

    (df.select(*[written(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])
     .write.options(**_EXACT_CSV, quoteAll=True).csv(path))


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows :func:`write_exact_csv` wrote, with the column types of ``schema``."""
    def read(name: str) -> F.Column:
        parts = F.split(F.col(f"`{name}`"), r"\\\\", -1)  # between doubled backslashes every mark stands for itself
        for plain, mark in _ESCAPES[1:]:
            parts = _replace_in(parts, mark, plain)
        return F.array_join(parts, "\\").alias(name)

    found = spark.read.schema(schema).options(**_EXACT_CSV).csv(path)
    return found.select(*[read(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema])


def _replace_in(parts: F.Column, old: str, new: str) -> F.Column:
    return F.transform(parts, lambda x: F.replace(x, F.lit(old), F.lit(new)))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All listings, written as CSV files and read back with every value unchanged."""
    path = scratch_path(spark, "listings-csv")
    listings = read_table(spark, folder, "listings")
    write_exact_csv(listings, path)
    return read_exact_csv(spark, path, listings.schema)


CSV_ROUND_TRIP_SQL = "SELECT * FROM listings"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Typed Parquet output; optionally partitioned so later reads prune by partition."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
