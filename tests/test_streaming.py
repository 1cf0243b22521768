"""Streaming ingestion: several arriving files, restarts on the same checkpoint, replayed batches.

All rows are made up for the test.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tabpredict.sources.tables import FIRM_PANEL_SCHEMA, LISTINGS_SCHEMA, SURVEY_PEOPLE_SCHEMA
from tabpredict.streaming import ingest, keyed
from tabpredict.streaming.keyed import read_keyed


def survey_row(x, hours, earn, age):
    return (x, x * 10, "January", "AA", 100.0, earn, hours, 40, 1, None, age, 1, 1, 0, 0, "Native", "01",
            "Restaurants (7220)", 4110, "Private, For Profit ", "No", "No", "Employed-At Work")


def write(spark, rows, schema, path):
    """One arriving Parquet file with the declared schema."""
    names = [f.name for f in schema.fields]
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=to_arrow_schema(schema))
    pq.write_table(table, path)


def test_wage_stream_quarantines_and_survives_restart(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    first = [survey_row(1, 40, 500.0, 30), survey_row(2, None, 500.0, 30), survey_row(3, 0, 0.0, 15),
             survey_row(4, 20, None, 40), survey_row(5, 35, 300.0, 65), survey_row(6, 35, 300.0, 16)]
    write(spark, first, SURVEY_PEOPLE_SCHEMA, str(src / "survey_people-1.parquet"))
    out = tmp_path / "out"
    args = (spark, str(src), str(out / "clean"), str(out / "bad"), str(out / "ck"))
    ingest.wage_sample_into(*args)
    write(spark, [survey_row(7, 10, 100.0, 64), survey_row(8, 10, 0.0, 50)], SURVEY_PEOPLE_SCHEMA,
          str(src / "survey_people-2.parquet"))
    ingest.wage_sample_into(*args)
    ingest.wage_sample_into(*args)
    clean = spark.read.parquet(str(out / "clean"))
    assert sorted(r["x"] for r in clean.collect()) == [1, 6, 7]
    assert clean.where("x = 1").first()["class"] == "Private, For Profit "
    bad = {r["x"]: r["rule"] for r in spark.read.parquet(str(out / "bad")).collect()}
    assert bad == {2: "hours", 3: "hours", 4: "earnings", 5: "age", 8: "earnings"}


def listing_row(i, day, scraped, price, district="Mitte"):
    return (i, day, scraped, price, 2, "Entire home/apt", "Entire loft", district, None, None, "1 bath", 1, 1,
            '["Wifi"]', None, None)


def test_scrape_counts_keep_late_rows_and_drop_copies(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    d1, d2 = dt.date(2022, 12, 15), dt.date(2023, 9, 12)
    ts = dt.datetime
    rows = [listing_row(1, d1, ts(2022, 12, 15, 8), "$100.00"), listing_row(1, d1, ts(2022, 12, 15, 8), "$100.00"),
            listing_row(2, d1, ts(2023, 1, 24, 9), "$1,250.00"), listing_row(3, d1, ts(2022, 12, 20, 0), None)]
    out = tmp_path / "out"
    args = (spark, str(src), str(out / "table"), str(out / "ck"))
    write(spark, [listing_row(1, d2, ts(2023, 9, 13), "$90.00")], LISTINGS_SCHEMA, str(src / "listings-a.parquet"))
    ingest.scraped_rows_into(*args)  # the later scrape arrives in an earlier batch
    write(spark, rows, LISTINGS_SCHEMA, str(src / "listings-b.parquet"))
    ingest.scraped_rows_into(*args)
    got = {r["snapshot_date"]: r for r in ingest.scrape_counts(read_keyed(spark, str(out / "table"))).collect()}
    assert (got[d1]["rows"], got[d1]["late_rows"], got[d1]["priced"], got[d1]["price_sum"]) == (3, 2, 2, 1350.0)
    assert (got[d2]["rows"], got[d2]["late_rows"]) == (1, 0)


def test_latest_state_one_by_one_equals_one_pass_and_replays_change_nothing(spark, tmp_path):
    d1, d2 = dt.date(2022, 12, 15), dt.date(2023, 9, 12)
    ts = dt.datetime
    scrape1 = [listing_row(1, d1, ts(2022, 12, 15), "$10.00"), listing_row(2, d1, ts(2022, 12, 16), None),
               listing_row(2, d1, ts(2022, 12, 16), "$20.00")]
    scrape2 = [listing_row(1, d2, ts(2023, 9, 12), "$12.00", "Nord"), listing_row(3, d2, ts(2023, 9, 12), "$5.00")]
    s1 = spark.createDataFrame(scrape1, LISTINGS_SCHEMA)
    s2 = spark.createDataFrame(scrape2, LISTINGS_SCHEMA)
    bucket = ingest.hash_bucket(["id"], ingest.LISTING_BUCKETS)
    step = str(tmp_path / "step")
    for batch in (s1, s2, s2):
        ingest.upsert(spark, step, batch.withColumn("bucket", bucket), "bucket", ingest.merge_latest)
    once = str(tmp_path / "once")
    ingest.upsert(spark, once, s1.unionByName(s2).withColumn("bucket", bucket), "bucket", ingest.merge_latest)

    def rows(path):
        return sorted(tuple(r) for r in ingest.latest_state_table(read_keyed(spark, path)).collect())

    backwards = str(tmp_path / "backwards")
    for batch in (s2, s1):
        ingest.upsert(spark, backwards, batch.withColumn("bucket", bucket), "bucket", ingest.merge_latest)
    assert rows(step) == rows(once) == rows(backwards)
    got = {r["id"]: r for r in ingest.latest_state_table(read_keyed(spark, step)).collect()}
    assert (got[1]["price"], got[1]["neighbourhood_cleansed"], got[1]["seen"]) == ("$12.00", "Nord", 2)
    assert got[2]["price"] == "$20.00" and got[2]["seen"] == 1


def firm_row(comp_id, year, sales):
    values = {f.name: None for f in FIRM_PANEL_SCHEMA.fields}
    values.update(comp_id=comp_id, year=year, sales=sales, urban_m=1, balsheet_flag=0, balsheet_length=364,
                  balsheet_notfullyear=0)
    return tuple(values[f.name] for f in FIRM_PANEL_SCHEMA.fields)


def test_panel_upsert_later_batch_wins_and_reloading_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "panel")
    b1 = spark.createDataFrame([firm_row(1, 2010, 5.0), firm_row(1, 2010, 5.0), firm_row(2, 2011, 7.0)],
                               FIRM_PANEL_SCHEMA)
    b2 = spark.createDataFrame([firm_row(1, 2010, 6.0), firm_row(3, 2011, None)], FIRM_PANEL_SCHEMA)
    r1 = ingest.upsert_panel_batch(spark, table, b1)
    assert r1 == {"incoming": 3, "repeated_in_batch": 1, "already_stored": 0}
    ingest.upsert_panel_batch(spark, table, b2)
    before = sorted(tuple(r) for r in read_keyed(spark, table).select(*ingest.FIRM_COLUMNS).collect())
    r3 = ingest.upsert_panel_batch(spark, table, b2)
    after = sorted(tuple(r) for r in read_keyed(spark, table).select(*ingest.FIRM_COLUMNS).collect())
    assert before == after and r3["already_stored"] == 2
    sales = {(r["comp_id"], r["year"]): r["sales"] for r in read_keyed(spark, table).collect()}
    assert sales == {(1, 2010): 6.0, (2, 2011): 7.0, (3, 2011): None}


def test_an_upsert_that_stops_halfway_leaves_the_old_table_and_can_be_replayed(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "panel")
    first = spark.createDataFrame([firm_row(1, 2010, 5.0), firm_row(2, 2010, 7.0)], FIRM_PANEL_SCHEMA)
    second = spark.createDataFrame([firm_row(1, 2010, 6.0), firm_row(3, 2011, 1.0)], FIRM_PANEL_SCHEMA)
    ingest.upsert_panel_batch(spark, table, first)

    def stop(*args):
        raise InterruptedError

    def sales():
        return sorted((r["comp_id"], r["sales"]) for r in read_keyed(spark, table).collect())

    with monkeypatch.context() as patch:
        patch.setattr(keyed.F, "concat_ws", stop)  # the new rows are written by then, the list of folders is not
        with pytest.raises(InterruptedError):
            ingest.upsert_panel_batch(spark, table, second)
    assert sales() == [(1, 5.0), (2, 7.0)]
    ingest.upsert_panel_batch(spark, table, second)
    assert sales() == [(1, 6.0), (2, 7.0), (3, 1.0)]


def deliver(spark, rows, schema, path, in_folder):
    """A delivery as one file, or as a folder with a file for each row."""
    if in_folder:
        path.mkdir()
    for i, part in enumerate([[row] for row in rows] if in_folder else [rows]):
        write(spark, part, schema, str(path / f"part-{i}.parquet" if in_folder else path))


@pytest.mark.parametrize("in_folder", [False, True])
def test_panel_deliveries_are_files_or_folders(spark, tmp_path, in_folder):
    rows = [firm_row(1, 2010, 5.0), firm_row(1, 2010, 5.0), firm_row(2, 2011, 7.0)]
    deliver(spark, rows, FIRM_PANEL_SCHEMA, tmp_path / "firm_panel.parquet", in_folder)
    assert sorted(r["sales"] for r in ingest.firm_panel_upsert(spark, str(tmp_path)).collect()) == [5.0, 7.0]


def test_of_panel_files_that_wait_together_the_later_wins(spark, tmp_path):
    for name, sales, time in (("firm_panel-b.parquet", 5.0, 1_000_000_000), ("firm_panel-a.parquet", 6.0, 1_000_000_100)):
        write(spark, [firm_row(1, 2010, sales)], FIRM_PANEL_SCHEMA, str(tmp_path / name))
        os.utime(tmp_path / name, (time, time))
    reports = ingest.panel_upsert_into(spark, str(tmp_path), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert reports == [{"incoming": 2, "repeated_in_batch": 0, "already_stored": 0}]
    assert [r["sales"] for r in read_keyed(spark, str(tmp_path / "table")).collect()] == [6.0]


@pytest.mark.parametrize("in_folder", [False, True])
def test_scrape_deliveries_are_files_or_folders(spark, tmp_path, in_folder):
    day, time = dt.date(2023, 9, 12), dt.datetime(2023, 9, 12)
    rows = [listing_row(1, day, time, "$10.00"), listing_row(2, day, time, "$20.00")]
    deliver(spark, rows, LISTINGS_SCHEMA, tmp_path / "listings.parquet", in_folder)
    assert sorted(r["price"] for r in ingest.listing_latest_state(spark, str(tmp_path)).collect()) == ["$10.00", "$20.00"]
    assert [r["price_sum"] for r in ingest.listing_scrape_stream(spark, str(tmp_path)).collect()] == [30.0]


@pytest.mark.parametrize("in_folder", [False, True])
def test_survey_deliveries_are_files_or_folders(spark, tmp_path, in_folder):
    rows = [survey_row(1, 40, 500.0, 30), survey_row(2, None, 500.0, 30)]
    deliver(spark, rows, SURVEY_PEOPLE_SCHEMA, tmp_path / "survey_people.parquet", in_folder)
    assert [r["x"] for r in ingest.wage_sample_stream(spark, str(tmp_path)).collect()] == [1]
    held = {r["rule"]: r["rows"] for r in ingest.wage_quarantine_report(spark, str(tmp_path)).collect()}
    assert held == {"hours": 1, "earnings": 0, "age": 0}


@pytest.mark.parametrize("in_folder", [None, False])
def test_keyed_tables_are_empty_before_any_row_has_arrived(spark, tmp_path, in_folder):
    if in_folder is not None:
        deliver(spark, [], LISTINGS_SCHEMA, tmp_path / "listings.parquet", in_folder)
        deliver(spark, [], FIRM_PANEL_SCHEMA, tmp_path / "firm_panel.parquet", in_folder)
    state = ingest.listing_latest_state(spark, str(tmp_path))
    assert state.columns == [*ingest.LATEST_STATE_COLUMNS, "seen"] and state.collect() == []
    panel = ingest.firm_panel_upsert(spark, str(tmp_path))
    assert panel.columns == FIRM_PANEL_SCHEMA.names and panel.collect() == []


def test_every_rule_is_reported_before_any_survey_row_has_arrived(spark, tmp_path):
    held = {r["rule"]: r["rows"] for r in ingest.wage_quarantine_report(spark, str(tmp_path)).collect()}
    assert held == {"hours": 0, "earnings": 0, "age": 0}
