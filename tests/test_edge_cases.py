"""Inputs on which simpler definitions break: constants, single extreme rows, years nobody reports. All rows are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tabpredict.operators.evaluate import regression_metrics
from tabpredict.operators.linear import fit_logit, logit_by_fold, marginal_effects
from tabpredict.operators.panel import complete_panel, panel_diff, panel_lead
from tabpredict.plans import firm
from tabpredict.sources.tables import LISTINGS_SCHEMA, read_csv, read_exact_csv, write_exact_csv


def test_squared_correlation_is_null_for_a_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (4.0, 5.0, 8.0), (None, 5.0, 1.0)], "y double, c double, p double")
    assert regression_metrics(df, "y", "c").first()["r2"] is None
    assert math.isclose(regression_metrics(df, "y", "p").first()["r2"], 1.0)


def outlying_rows(spark):
    rows = [(float(i % 10), float((i * 7) % 10 < i % 10), i % 3) for i in range(300)] + [(500.0, 1.0, 0)]
    return spark.createDataFrame(rows, "x double, y double, fold long")


def test_one_outlying_row_is_no_separation(spark):
    df = outlying_rows(spark)
    fit = fit_logit(df, "y", ["x"])
    assert fit.can_fit and fit.coef[1] > 0
    assert all(f.can_fit for f in logit_by_fold(df, "y", ["x"], "fold").values())
    apart = df.withColumn("y", (F.col("x") > 4.5).cast("double"))
    assert not fit_logit(apart, "y", ["x"]).can_fit
    assert not any(f.can_fit for f in logit_by_fold(apart, "y", ["x"], "fold").values())


def test_effects_keep_their_terms_without_an_optimum(spark):
    apart = outlying_rows(spark).withColumn("y", (F.col("x") > 4.5).cast("double"))
    assert marginal_effects(apart, fit_logit(apart, "y", ["x"]), ["x"], {}) == [("x", None)]


def test_offsets_do_not_reach_over_a_year_that_nobody_reports(spark):
    df = spark.createDataFrame([(1, 2008, 1.0), (1, 2010, 5.0), (1, 2011, 6.0), (2, 2008, 2.0)], "comp_id long, year int, v double")
    out = complete_panel(df).withColumns({"change": panel_diff("v"), "ahead": panel_lead("v", 2)})
    got = {(r["comp_id"], r["year"]): (r["present"], r["change"], r["ahead"]) for r in out.collect()}
    assert got == {(1, 2008): (1, None, 5.0), (1, 2010): (1, None, None), (1, 2011): (1, 1.0, None),
                   (2, 2008): (1, None, None), (2, 2010): (0, None, None), (2, 2011): (0, None, None)}


def test_growth_sample_reads_the_panel_once(spark, small_dir):
    plan = firm.growth_sample_frame(firm.deduped_panel(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_exact_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " ", "NA", "null", r"\N", "\\", r"a\nb", "a\nb\r\n", '"quoted", "and" commas', " both ends ", "ä§ß\x85\x01\0", "\\\n\\n", "\t"]
    rows = [(i, dt.date(2022, 12, 15), dt.datetime(2022, 3, 27, 1, 30, 0, 123456 + i), t, i, t, t, t, None, None, t, None, 1, t, None, None)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    write_exact_csv(df, str(tmp_path / "csv"))
    back = read_exact_csv(spark, str(tmp_path / "csv"), LISTINGS_SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_blank_fields_become_null_only_on_request(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n"",1\nx,2\nNA,3\n')
    read = lambda **options: [r["a"] for r in read_csv(spark, str(tmp_path / "t.csv"), "a string, b int", **options).orderBy("b").collect()]
    assert read() == ["", "x", None]
    assert read(blank_is_null=True) == [None, "x", None]
