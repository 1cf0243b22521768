"""Rental listing jobs: the cleaned apartment sample and the price tables built on it.

Listings arrive as two scrapes. Rows equal in (id, snapshot_date) are copies,
so de-duplication hashes that key. Every feature is an expression of its own
row, so the feature table is one scan, one de-duplicating shuffle and one
code-generated projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.functions.scalar import item_count, keyword_flag, parse_price
from tabpredict.operators.clean import fit_scales
from tabpredict.operators.profile import box_stats as box_stats_op
from tabpredict.operators.profile import histogram
from tabpredict.operators.relational import sample_funnel as funnel_op
from tabpredict.session import store_report
from tabpredict.sources.tables import LISTINGS_SCHEMA, table_path

KEY = ["id", "snapshot_date"]
LATEST_SCRAPE = "2023-09-12"
EARLIER_SCRAPE = "2022-12-15"
EMPTY_COLUMNS = ["neighbourhood_group_cleansed", "bathrooms", "calendar_updated", "license"]
KEPT_ROOM_TYPE = "Entire home/apt"
KEPT_PROPERTY_TYPES = ["Entire loft", "Entire serviced apartment", "Entire rental unit", "Entire place"]
MIN_GUESTS, MAX_GUESTS = 2, 6
MIN_PRICE, MAX_PRICE = 30.0, 400.0
# Mis-encoded letters in district names and their repairs (control characters and the section sign).
DISTRICT_REPAIRS = {"\u009f": "ü", "\u008a": "ä", "\u009a": "ö", "§": "ß"}
# Bathroom text to a count: half baths and whole or half baths from 0 to 4.5; other text counts 5.
HALF_BATH = "Half-bath"
BATH_COUNTS = [0.0, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5]
OTHER_BATHS = 5.0
# Amenity keywords (matched case-insensitively, also inside words) and their flag columns.
AMENITY_FLAGS = [("TV", "tv"), ("Wifi", "wifi"), ("Dishwasher", "dishwasher"), ("Coffee maker", "coffeemaker"),
                 ("Air condition", "aircon"), ("Microwave", "microwave"), ("heating", "heating"),
                 ("Refrigerator", "fridge"), ("Bathtub", "bathtub"), ("kitchen", "kitchen"), ("pool", "pool")]
FEATURE_COLUMNS = ["id", "price_numeric", "district", "property_type", "accommodates", "bathroom",
                   "bathrooms_text_flag", "bedrooms", "bedrooms_flag", "beds", "beds_flag"] + \
                  [name for _, name in AMENITY_FLAGS] + ["amenity_length"]
NUMERIC_FEATURES = ["accommodates", "bathroom", "bedrooms", "beds", "amenity_length"]


def bath_text(n: float) -> str:
    """The scraped wording of a whole or half bath count: '1 bath', '1.5 baths', '0 baths'."""
    label = str(int(n)) if float(n).is_integer() else str(n)
    return f"{label} bath" if n == 1 else f"{label} baths"


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LISTINGS_SCHEMA).parquet(table_path(folder, "listings"))


def deduped_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_listings(spark, folder).dropDuplicates(KEY)


def price_col(col: str = "price") -> Column:
    return parse_price(col)


def bathroom_count(col: str = "bathrooms_text") -> Column:
    mapping = {bath_text(n): n for n in BATH_COUNTS}
    mapping[HALF_BATH] = 0.5
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(col)
    return (F.when(c.isNull() | (c == ""), F.lit(0.0))
            .otherwise(F.coalesce(F.try_element_at(lookup, c), F.lit(OTHER_BATHS))))


def repaired_district(col: str = "neighbourhood_cleansed") -> Column:
    return F.translate(F.col(col), "".join(DISTRICT_REPAIRS), "".join(DISTRICT_REPAIRS.values()))


def within_price_limits(price: Column) -> Column:
    """Whether a nightly price lies within the sample's limits; NULL for an unknown price."""
    return (price > MIN_PRICE) & (price < MAX_PRICE)


def sample_filters() -> list[tuple[str, Column]]:
    """The listing sample's filters, in order; an unknown result drops the row."""
    return [
        ("accommodates", F.col("accommodates").between(MIN_GUESTS, MAX_GUESTS)),
        ("room_type", F.col("room_type") == KEPT_ROOM_TYPE),
        ("property_type", F.col("property_type").isin(*KEPT_PROPERTY_TYPES)),
        ("price", within_price_limits(price_col())),
    ]


def listing_features_frame(listings: DataFrame, any_price: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Clean one scrape's rows into the apartment sample with its features.

    ``any_price`` leaves out the price filter, so apartments with a missing or extreme price stay.
    ``keep`` names columns of ``listings`` to return besides the features.
    """
    trimmed = listings.drop(*EMPTY_COLUMNS)
    cond = F.lit(True)
    for name, c in sample_filters():
        if not (any_price and name == "price"):
            cond = cond & c
    kept = trimmed.where(cond)
    bt = F.col("bathrooms_text")
    feats = {
        "price_numeric": price_col(),
        "district": repaired_district(),
        "bathroom": bathroom_count(),
        "bathrooms_text_flag": (bt.isNull() | (bt == "")).cast("int"),
        "bedrooms_flag": F.col("bedrooms").isNull().cast("int"),
        "beds_flag": F.col("beds").isNull().cast("int"),
        "bedrooms": F.coalesce(F.col("bedrooms"), F.lit(0)),
        "beds": F.coalesce(F.col("beds"), F.lit(0)),
        "amenity_length": item_count("amenities"),
        **{name: keyword_flag("amenities", pat) for pat, name in AMENITY_FLAGS},
    }
    return kept.withColumns(feats).select(*FEATURE_COLUMNS, *keep)


def scrape_rows(spark: SparkSession, folder: str, snapshot_date: str) -> DataFrame:
    """One scrape's rows, exact duplicates once; the date filter reaches the Parquet scan."""
    day = dt.date.fromisoformat(snapshot_date)
    return read_listings(spark, folder).where(F.col("snapshot_date") == F.lit(day)).dropDuplicates(KEY)


def apartment_sample(spark: SparkSession, folder: str, snapshot_date: str = LATEST_SCRAPE) -> DataFrame:
    """The cleaned, feature-rich apartment sample of one scrape, one row per listing."""
    return listing_features_frame(scrape_rows(spark, folder, snapshot_date))


def listing_features(spark: SparkSession, folder: str, snapshot_date: str = LATEST_SCRAPE) -> DataFrame:
    """As :func:`apartment_sample`; the rows left after each filter are added to the report ``listing_sample``."""
    funnel = funnel_op(scrape_rows(spark, folder, snapshot_date), sample_filters())
    store_report(spark, "listing_sample", funnel.withColumn("snapshot_date", F.lit(snapshot_date)))
    return apartment_sample(spark, folder, snapshot_date)


def _bath_sql() -> str:
    cases = " ".join(f"WHEN '{bath_text(n)}' THEN {n}" for n in BATH_COUNTS)
    return (f"CASE WHEN bathrooms_text IS NULL OR bathrooms_text = '' THEN 0.0 "
            f"ELSE CASE bathrooms_text WHEN 'Half-bath' THEN 0.5 {cases} ELSE 5.0 END END")


_PRICE_SQL = "TRY_CAST(nullif(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


def listing_features_sql(snapshot_date: str = LATEST_SCRAPE) -> str:
    flags = ",\n  ".join(f"CAST(contains(lower(amenities), lower('{pat}')) AS INTEGER) AS {name}"
                         for pat, name in AMENITY_FLAGS)
    return f"""(SELECT id, {_PRICE_SQL} AS price_numeric,
  replace(replace(replace(replace(neighbourhood_cleansed, chr(159), 'ü'), chr(138), 'ä'), chr(154), 'ö'), '§', 'ß')
    AS district,
  property_type, accommodates, {_bath_sql()} AS bathroom,
  CASE WHEN bathrooms_text IS NULL OR bathrooms_text = '' THEN 1 ELSE 0 END AS bathrooms_text_flag,
  coalesce(bedrooms, 0) AS bedrooms, CASE WHEN bedrooms IS NULL THEN 1 ELSE 0 END AS bedrooms_flag,
  coalesce(beds, 0) AS beds, CASE WHEN beds IS NULL THEN 1 ELSE 0 END AS beds_flag,
  {flags},
  CAST(length(amenities) - length(replace(amenities, ',', '')) + 1 AS INTEGER) AS amenity_length
FROM (SELECT DISTINCT * FROM listings WHERE snapshot_date = DATE '{snapshot_date}')
WHERE accommodates BETWEEN 2 AND 6 AND room_type = 'Entire home/apt'
  AND property_type IN ('Entire loft', 'Entire serviced apartment', 'Entire rental unit', 'Entire place')
  AND {_PRICE_SQL} > 30 AND {_PRICE_SQL} < 400)"""


LISTING_FEATURES_SQL = "SELECT * FROM " + listing_features_sql()


def sample_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each successive filter of the listing sample, per scrape."""
    return funnel_op(deduped_listings(spark, folder), sample_filters(), by=["snapshot_date"])


SAMPLE_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings),
c AS (
  SELECT snapshot_date, count(*) AS s0,
         count_if(accommodates BETWEEN 2 AND 6) AS s1,
         count_if(accommodates BETWEEN 2 AND 6 AND room_type = 'Entire home/apt') AS s2,
         count_if(accommodates BETWEEN 2 AND 6 AND room_type = 'Entire home/apt' AND property_type IN
                  ('Entire loft', 'Entire serviced apartment', 'Entire rental unit', 'Entire place')) AS s3,
         count_if(accommodates BETWEEN 2 AND 6 AND room_type = 'Entire home/apt' AND property_type IN
                  ('Entire loft', 'Entire serviced apartment', 'Entire rental unit', 'Entire place')
                  AND """ + _PRICE_SQL + " > 30 AND " + _PRICE_SQL + """ < 400) AS s4
  FROM l GROUP BY 1)
SELECT snapshot_date, CAST(step AS INTEGER) AS step, step_name, rows FROM (
  SELECT snapshot_date, 0 AS step, 'all' AS step_name, s0 AS rows FROM c UNION ALL
  SELECT snapshot_date, 1, 'accommodates', s1 FROM c UNION ALL
  SELECT snapshot_date, 2, 'room_type', s2 FROM c UNION ALL
  SELECT snapshot_date, 3, 'property_type', s3 FROM c UNION ALL
  SELECT snapshot_date, 4, 'price', s4 FROM c)
"""


def price_histogram(spark: SparkSession, folder: str, width: float = 10.0) -> DataFrame:
    """Counts of parsed nightly prices in right-closed bins of fixed width, per scrape."""
    rows = deduped_listings(spark, folder).select("snapshot_date", price_col().alias("price_numeric"))
    return histogram(rows, "price_numeric", width, 0.0, by=["snapshot_date"])


PRICE_HISTOGRAM_SQL = """
WITH l AS (SELECT snapshot_date, """ + _PRICE_SQL + """ AS p FROM (SELECT DISTINCT * FROM listings)),
b AS (SELECT snapshot_date, ceil(p / 10) AS k FROM l WHERE p IS NOT NULL)
SELECT snapshot_date, (k - 1) * 10.0 AS bin_lo, k * 10.0 AS bin_hi, count(*) AS n FROM b GROUP BY snapshot_date, k
"""


def box_stats(spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 200.0) -> DataFrame:
    """Price quartiles and whisker ends per district, after removing prices outside the display limits."""
    feats = apartment_sample(spark, folder)
    return box_stats_op(feats, "price_numeric", ["district"], limits=(lo, hi))


BOX_STATS_SQL = """
WITH f AS (SELECT district, price_numeric AS v FROM """ + listing_features_sql() + """ WHERE price_numeric BETWEEN 0 AND 200),
q AS (SELECT district, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM f GROUP BY 1)
SELECT q.district, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count_if(NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1))) AS outliers
FROM f JOIN q USING (district) GROUP BY q.district, q.n, q.q1, q.median, q.q3
"""


def listing_price_change(spark: SparkSession, folder: str, old: str = EARLIER_SCRAPE,
                         new: str = LATEST_SCRAPE) -> DataFrame:
    """Nightly price change between the two scrapes for listings priced in both (one shuffle by id)."""
    rows = deduped_listings(spark, folder).withColumn("_p", price_col())
    old_d, new_d = dt.date.fromisoformat(old), dt.date.fromisoformat(new)

    def latest(day):
        on_day = F.col("snapshot_date") == F.lit(day)
        return F.max_by(F.when(on_day, F.col("_p")), F.when(on_day, F.col("last_scraped")))

    per_id = rows.groupBy("id").agg(latest(old_d).alias("price_old"), latest(new_d).alias("price_new"))
    both = per_id.where(F.col("price_old").isNotNull() & F.col("price_new").isNotNull())
    change = F.col("price_new") - F.col("price_old")
    return both.select("id", "price_old", "price_new", change.alias("change"),
                       F.try_divide(change, F.col("price_old")).alias("pct_change"))


LISTING_PRICE_CHANGE_SQL = """
WITH l AS (SELECT id, snapshot_date, last_scraped, """ + _PRICE_SQL + """ AS p FROM (SELECT DISTINCT * FROM listings)),
o AS (SELECT id, arg_max(p, last_scraped) AS p FROM l WHERE snapshot_date = DATE '2022-12-15' GROUP BY 1),
n AS (SELECT id, arg_max(p, last_scraped) AS p FROM l WHERE snapshot_date = DATE '2023-09-12' GROUP BY 1)
SELECT o.id, o.p AS price_old, n.p AS price_new, n.p - o.p AS change,
       CASE WHEN o.p = 0 THEN NULL ELSE (n.p - o.p) / o.p END AS pct_change
FROM o JOIN n USING (id) WHERE o.p IS NOT NULL AND n.p IS NOT NULL
"""


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of nightly price on amenity count within each guest capacity."""
    feats = apartment_sample(spark, folder)
    x, y = "amenity_length", "price_numeric"
    return feats.groupBy("accommodates").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.regr_intercept(F.col(y), F.col(x)), F.avg(y)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"))


TREND_FIT_SQL = """
SELECT accommodates, count(*) AS n, coalesce(regr_intercept(price_numeric, amenity_length), avg(price_numeric))
         AS intercept, regr_slope(price_numeric, amenity_length) AS slope
FROM """ + listing_features_sql() + """ GROUP BY 1
"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric listing features centred and scaled by mean and sample sd, one row per (id, feature)."""
    feats = apartment_sample(spark, folder)
    scales = fit_scales(feats, NUMERIC_FEATURES, ddof=1)

    def z(c: str) -> Column:
        m, s = scales[c]
        if m is None or s is None or s == 0:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(m)) / F.lit(s)

    return feats.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), z(c).alias("z")) for c in NUMERIC_FEATURES])).alias("s")
    ).select("id", "s.feature", "s.z")


STANDARDIZE_FEATURES_SQL = """
WITH f AS """ + listing_features_sql() + """,
l AS (UNPIVOT (SELECT id, CAST(accommodates AS DOUBLE) AS accommodates, bathroom, CAST(bedrooms AS DOUBLE) AS bedrooms,
               CAST(beds AS DOUBLE) AS beds, CAST(amenity_length AS DOUBLE) AS amenity_length FROM f)
      ON accommodates, bathroom, bedrooms, beds, amenity_length INTO NAME feature VALUE v)
SELECT id, feature, CASE WHEN stddev_samp(v) OVER w = 0 THEN NULL
                         ELSE (v - avg(v) OVER w) / stddev_samp(v) OVER w END AS z
FROM l WINDOW w AS (PARTITION BY feature)
"""


def listing_turnover(spark: SparkSession, folder: str, old: str = EARLIER_SCRAPE, new: str = LATEST_SCRAPE) -> DataFrame:
    """Per district, how many listings stayed, vanished or were added between two scrapes.

    A listing counts once per scrape and lies in the district of its newer row.
    """
    is_new = F.col("snapshot_date") == F.lit(new).cast("date")
    ids = (read_listings(spark, folder).where(F.col("snapshot_date").isin(F.lit(old).cast("date"), F.lit(new).cast("date")))
           .groupBy("id").agg(F.bool_or(is_new).alias("in_new"), F.bool_or(~is_new).alias("in_old"),
                              F.max(F.struct("snapshot_date", repaired_district().alias("district"))).alias("latest")))
    counts = ids.groupBy(F.col("latest.district").alias("district")).agg(
        F.count_if(F.col("in_new") & F.col("in_old")).alias("kept"), F.count_if(~F.col("in_new")).alias("gone"),
        F.count_if(~F.col("in_old")).alias("added"))
    return counts.withColumn("gone_share", F.try_divide(F.col("gone").cast("double"), F.col("kept") + F.col("gone")))


LISTING_TURNOVER_SQL = """
WITH l AS (
  SELECT id, snapshot_date = DATE '2023-09-12' AS is_new,
         replace(replace(replace(replace(neighbourhood_cleansed, chr(159), 'ü'), chr(138), 'ä'), chr(154), 'ö'), '§', 'ß') AS d
  FROM listings WHERE snapshot_date IN (DATE '2022-12-15', DATE '2023-09-12')),
i AS (SELECT id, bool_or(is_new) AS n, bool_or(NOT is_new) AS o,
             CASE WHEN bool_or(is_new) THEN max(d) FILTER (is_new) ELSE max(d) END AS district FROM l GROUP BY id)
SELECT district, count(*) FILTER (n AND o) AS kept, count(*) FILTER (NOT n) AS gone, count(*) FILTER (NOT o) AS added,
       count(*) FILTER (NOT n) / nullif(count(*) FILTER (o), 0) AS gone_share
FROM i GROUP BY district
"""


def snapshot_drift(spark: SparkSession, folder: str, old: str = EARLIER_SCRAPE, new: str = LATEST_SCRAPE) -> DataFrame:
    """How far each price-model feature moved between two scrapes, in standard deviations.

    One row per numeric feature, and per district and property type taken as a 0/1 feature.
    Means and variances of the numeric features come from one wide aggregation; those of a 0/1
    feature follow from its counts.
    """
    rows = listing_features_frame(scrape_rows(spark, folder, old)).withColumn("_old", F.lit(True)).unionByName(
        listing_features_frame(scrape_rows(spark, folder, new)).withColumn("_old", F.lit(False)))
    is_old = F.col("_old")
    numeric = [c for c in FEATURE_COLUMNS if c not in ("id", "district", "property_type")]
    parts = {"mean_old": (F.avg, is_old), "mean_new": (F.avg, ~is_old), "var_old": (F.var_samp, is_old), "var_new": (F.var_samp, ~is_old)}
    wide = rows.agg(F.count_if(is_old).alias("n_old"), F.count_if(~is_old).alias("n_new"), *[
        how(F.when(which, F.col(c))).alias(f"{c}_{part}") for c in numeric for part, (how, which) in parts.items()])
    measured = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}_{part}").alias(part) for part in parts]) for c in numeric])).alias("f")).select("f.*")

    levels = F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in ("district", "property_type")])
    counted = (rows.select("_old", F.explode(levels).alias("feature")).where("feature IS NOT NULL").groupBy("feature")
               .agg(F.count_if(is_old).alias("k_old"), F.count_if(~is_old).alias("k_new"))
               .join(wide.select("n_old", "n_new"), F.lit(True)))
    share = {t: F.coalesce(F.try_divide(f"k_{t}", f"n_{t}"), F.lit(0.0)) for t in ("old", "new")}
    shares = counted.select("feature", share["old"].alias("mean_old"), share["new"].alias("mean_new"), *[
        F.try_divide(share[t] * (1 - share[t]) * F.col(f"n_{t}"), F.col(f"n_{t}") - 1).alias(f"var_{t}") for t in ("old", "new")])
    spread = F.sqrt((F.col("var_old") + F.col("var_new")) / 2)
    return measured.unionByName(shares).select(
        "feature", "mean_old", "mean_new", F.try_divide(F.col("mean_new") - F.col("mean_old"), spread).alias("drift"))


SNAPSHOT_DRIFT_SQL = "WITH f AS (SELECT 'old' AS scrape, * FROM " + listing_features_sql(EARLIER_SCRAPE) + """
  UNION ALL SELECT 'new', * FROM """ + listing_features_sql(LATEST_SCRAPE) + """),
v AS (
  UNPIVOT (SELECT scrape, COLUMNS(* EXCLUDE (scrape, id, district, property_type))::DOUBLE FROM f)
  ON COLUMNS(* EXCLUDE scrape) INTO NAME feature VALUE v
  UNION ALL
  SELECT scrape, 'district=' || d.district, CAST(f.district = d.district AS DOUBLE) FROM f, (SELECT DISTINCT district FROM f) d
  UNION ALL
  SELECT scrape, 'property_type=' || t.property_type, CAST(f.property_type = t.property_type AS DOUBLE)
  FROM f, (SELECT DISTINCT property_type FROM f) t),
m AS (SELECT feature, avg(v) FILTER (scrape = 'old') AS mean_old, avg(v) FILTER (scrape = 'new') AS mean_new,
             var_samp(v) FILTER (scrape = 'old') AS var_old, var_samp(v) FILTER (scrape = 'new') AS var_new FROM v GROUP BY 1)
SELECT feature, mean_old, mean_new, (mean_new - mean_old) / nullif(sqrt((var_old + var_new) / 2), 0) AS drift FROM m
"""


#: A JSON string; its repeats are possessive, so that long lists need no backtracking.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def name_list(col: str) -> Column:
    """The distinct names in a JSON list of strings; NULL for any other text."""
    outline = F.regexp_replace(F.regexp_replace(F.col(col), _JSON_STRING, "s"), r"\s", "")
    return F.when(outline.rlike(r"^\[(?:s(?:,s)*+)?\]$"), F.array_distinct(F.from_json(col, "array<string>")))


def amenity_premiums(apartments: DataFrame, by: Sequence[str] = ("district", "accommodates")) -> DataFrame:
    """For every amenity, how much more apartments with it cost than those without it that are equal in ``by``.

    ``n`` apartments have the amenity, and ``compared`` of them have a comparable one without it. What those without
    cost follows from the totals of all comparable apartments, so no two apartments are ever paired.
    """
    rows = apartments.select(*by, "price_numeric", name_list("amenities").alias("names")).where("names IS NOT NULL")
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("all_n"), F.sum("price_numeric").alias("all_price"))
    having = (rows.select(*by, "price_numeric", F.explode("names").alias("amenity")).groupBy(*by, "amenity")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("price_numeric").alias("price")))
    cells = having.join(groups, list(by)).withColumn("compared", F.when(F.col("all_n") > F.col("n"), F.col("n")).otherwise(0))
    more = F.when(F.col("compared") > 0, F.expr("price - n * (all_price - price) / (all_n - n)"))
    return (cells.groupBy("amenity").agg(F.sum("n").alias("n"), F.sum("compared").alias("compared"), F.sum(more).alias("more"))
            .select("amenity", "n", "compared", F.try_divide("more", "compared").alias("premium")))


def amenity_price_premium(spark: SparkSession, folder: str, snapshot_date: str = LATEST_SCRAPE) -> DataFrame:
    """What each amenity adds to the nightly price among apartments of the same district and size."""
    return amenity_premiums(listing_features_frame(scrape_rows(spark, folder, snapshot_date), keep=["amenities"]))


AMENITY_PRICE_PREMIUM_SQL = """
WITH f AS (SELECT f.*, list_distinct(CAST(CAST(l.amenities AS JSON) AS VARCHAR[])) AS names
           FROM """ + listing_features_sql() + f""" f
           JOIN (SELECT DISTINCT id, amenities FROM listings WHERE snapshot_date = DATE '{LATEST_SCRAPE}') l ON l.id = f.id),
h AS (SELECT id, district, accommodates, price_numeric, unnest(names) AS amenity FROM f),
c AS (SELECT h.amenity, h.id, any_value(h.price_numeric) - avg(o.price_numeric) AS more
      FROM h LEFT JOIN f o ON o.district = h.district AND o.accommodates = h.accommodates AND NOT list_contains(o.names, h.amenity)
      GROUP BY 1, 2)
SELECT amenity, count(*) AS n, count(more) AS compared, avg(more) AS premium FROM c GROUP BY 1
"""
