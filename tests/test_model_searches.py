"""Searches and studies on real listings whose prices follow a rule made up for the test: 25 for each guest on top of 40."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tabpredict.plans import firm, growth_models, price_models, profiling
from tabpredict.plans.listing import EARLIER_SCRAPE

OTHER_TABLES = ("survey_people", "state_wages", "firm_panel")


@pytest.fixture(scope="module")
def ruled_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ruled"))
    larger = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    price = F.concat(F.lit("$"), F.format_number(40 + 25 * F.col("accommodates"), 2))
    spark.read.parquet(f"{larger}/listings.parquet").withColumn("price", price).write.parquet(f"{folder}/listings.parquet")
    for name in OTHER_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def price_spread(spark, folder):
    return price_models.apartment_sample(spark, folder).agg(F.stddev(price_models.LABEL)).first()[0]


def chosen(rows, error="cv_rmse"):
    """The selected grid point, which must be the only one and have the smallest error."""
    best = [r for r in rows if r["selected"] == 1]
    assert len(best) == 1 and best[0][error] == min(r[error] for r in rows)
    return best[0]


def test_searches_find_the_price_rule(spark, ruled_dir):
    spread = price_spread(spark, ruled_dir)
    lasso = price_models.grid_search_lasso(spark, ruled_dir).collect()
    assert len(lasso) == len(price_models.LASSO_GRID)
    assert chosen(lasso)["penalty"] == min(price_models.LASSO_GRID) and chosen(lasso)["cv_rmse"] < 0.05 * spread
    forest = price_models.fit_forest_regressor(spark, ruled_dir).collect()
    assert len(forest) == len(price_models.FOREST_MTRY) * len(price_models.FOREST_MIN_NODE) and chosen(forest)["cv_rmse"] < 0.7 * spread
    boosting = price_models.fit_boosting_price(spark, ruled_dir).collect()
    assert len(boosting) == len(price_models.BOOST_DEPTHS) * len(price_models.BOOST_TREES) and chosen(boosting)["cv_rmse"] < 0.7 * spread


def test_guests_explain_the_ruled_prices(spark, ruled_dir):
    importance = price_models.impurity_importance(spark, ruled_dir).orderBy("rank").collect()
    assert importance[0]["feature"] == "accommodates" and math.isclose(sum(r["importance"] for r in importance), 1)
    assert price_models.shap_importance(spark, ruled_dir).orderBy("rank").first()["feature"] == "accommodates"


def test_models_of_one_scrape_hold_on_the_other(spark, ruled_dir):
    spread = price_spread(spark, ruled_dir)
    rows = price_models.listing_snapshot_validation(spark, ruled_dir).collect()
    assert {r["model"] for r in rows} == {"lasso", "random_forest", "boosting"} and len(rows) == 6
    assert all(r["rmse"] < (0.05 if r["model"] == "lasso" else 0.7) * spread for r in rows)
    expected = price_models.apartment_sample(spark, ruled_dir, EARLIER_SCRAPE).count()
    assert {r["n"] for r in rows if str(r["snapshot_date"]) == EARLIER_SCRAPE} == {expected}


def test_growth_penalties_drop_terms(spark, small_dir):
    path = growth_models.lasso_logit_path(spark, small_dir).orderBy(F.desc("penalty")).collect()
    assert len(path) == len(growth_models.LASSO_LOGIT_GRID) and path[0]["nonzero"] <= path[-1]["nonzero"]
    selection = growth_models.growth_lasso_selection(spark, small_dir).collect()
    assert len({r["term"] for r in selection}) == len(selection)
    assert all(r["coefficient"] is None or r["kept"] == int(r["coefficient"] != 0) for r in selection)


def test_growth_predictors_hold_the_firms_of_the_growth_sample(spark, small_dir):
    wide = firm.growth_predictors(spark, small_dir).select("comp_id", "label")
    sample = firm.growth_sample(spark, small_dir).select("comp_id", "label")
    assert wide.count() == sample.count() > 0 and wide.exceptAll(sample).isEmpty()


def test_approximate_quartiles_lie_between_close_ranks(spark, small_dir):
    panel = spark.read.parquet(f"{small_dir}/firm_panel.parquet")
    for row in profiling.approx_numeric_summary(spark, small_dir).where("n > 0").collect():
        c = F.col(row["column_name"])
        for share, value in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            below, up_to = panel.agg(F.count_if(c < value), F.count_if(c <= value)).first()
            assert below - 1 <= (share + 0.005) * row["n"] and up_to + 1 >= (share - 0.005) * row["n"]
