"""Properties of the study jobs on the smallest tables and on small rows built here."""

from pyspark.sql import functions as F
from tabpredict.plans.price_models import price_design


def test_unseen_level_scores_as_baseline(spark):
    def rows(district, prop):
        return (1, 100.0, district, prop, 2, 1.0, 0, 1, 0, 1, 0) + (1,) * 11 + (10,)
    cols = ("id long, price_numeric double, district string, property_type string, accommodates int, "
            "bathroom double, bathrooms_text_flag int, bedrooms int, bedrooms_flag int, beds int, beds_flag int, "
            "tv int, wifi int, dishwasher int, coffeemaker int, aircon int, microwave int, heating int, fridge int, "
            "bathtub int, kitchen int, pool int, amenity_length int")
    train = spark.createDataFrame([rows("Mitte", "Entire loft"), rows("Nord", "Entire place")], cols)
    levels = price_design(train).factor_levels
    other = spark.createDataFrame([rows("Neustadt", "Entire place")], cols)
    scored = price_design(other, levels).frame.first()
    assert scored["districtNord"] == 0.0 and scored["property_typeEntire place"] == 1.0


def test_segments_hold_every_firm_of_the_growth_sample(spark, small_dir):
    from tabpredict.plans import firm, growth_models
    rows = growth_models.segment_models(spark, small_dir).collect()
    assert {r["segment"] for r in rows} == {*growth_models.SEGMENTS, "other"}
    assert sum(r["train_rows"] + r["holdout_rows"] for r in rows) == firm.growth_sample(spark, small_dir).count()


def test_design_values_cover_both_studies(spark, small_dir):
    from tabpredict.plans import price_models
    design = price_models.one_hot_design(spark, small_dir)
    found = {(r["design"], r["rows"] % r["ids"]) for r in design.groupBy("design").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")).collect()}
    assert found == {("listing_price", 0), ("firm_growth", 0)}


def test_breakdown_of_chosen_listings_ends_at_the_prediction(spark, small_dir):
    from tabpredict.plans import price_models
    predicted = {r["id"]: r["shap"] for r in price_models.shap_values(spark, small_dir).where("feature = 'prediction'").collect()}
    chosen = sorted(predicted)[:3]
    last = {}
    for r in price_models.shap_breakdown(spark, small_dir, ids=chosen).orderBy("id", "step").collect():
        last[r["id"]] = r["running_total"]
    assert sorted(last) == chosen and all(abs(last[i] - predicted[i]) < 1e-6 for i in chosen)


def test_coefficient_table_holds_the_features_that_survive(spark, small_dir):
    from tabpredict.plans import price_models
    fitted = {r["term"]: r["coefficient"] for r in price_models.fit_lasso_price(spark, small_dir).collect()}
    listed = {r["term"]: r["coefficient"] for r in price_models.coefficient_table(spark, small_dir).collect()}
    assert listed and all(abs(fitted[t] - v) < 1e-9 and v != 0 for t, v in listed.items())


def test_rule_tree_finds_a_planted_rule(spark):
    from tabpredict.plans.growth_models import rule_tree
    rows = spark.range(2000).select(
        F.when((F.col("id") % 10 > 6) & (F.col("id") % 3 == 0), 1).otherwise(0).alias("label"),
        (F.col("id") % 10).cast("double").alias("size"), (F.col("id") % 3).cast("double").alias("kind"))
    leaves = rule_tree(rows, ["size", "kind"], min_leaf=50, cp=0.0028, max_depth=5).collect()
    positive = [r for r in leaves if r["predicted"] == 1]
    assert len(positive) == 1 and positive[0]["positive_rate"] == 1.0 and positive[0]["n"] == rows.where("label = 1").count()
    assert "size > " in positive[0]["rule"] and "kind <= " in positive[0]["rule"]


def test_every_fold_learns_from_all_positives_and_some_negatives(spark):
    from tabpredict.plans.growth_models import negatives_kept, split_firms
    split = split_firms(spark.range(1000).select(F.col("id").alias("comp_id"), (F.col("id") % 50 == 0).cast("int").alias("label"))).cache()
    assert split.count() == 1000 and split.where("fold >= 0 AND label = 1 AND learnt = 0").count() == 0
    assert split.where("fold < 0 AND learnt = 1").count() == 0
    assert split.where("learnt = 1 AND label = 0").select("fold").distinct().count() == 5
    assert 0.05 <= negatives_kept(split) < 0.06


def test_price_advice_keeps_the_sum_of_prices_asked(spark, small_dir):
    from tabpredict.plans import price_models
    rows = price_models.listing_price_advice(spark, small_dir).where("in_model = 1")
    asked, suggested = rows.agg(F.sum("asked"), F.sum("suggested")).first()
    assert abs(asked - suggested) < 1e-6 * asked


def test_forecast_ranks_every_scored_firm_once(spark, small_dir):
    from tabpredict.plans import growth_models
    rows = growth_models.growth_forecast(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    scores = [r["score"] for r in rows if r["score"] is not None]
    assert scores == sorted(scores, reverse=True) and all(r["score"] is None for r in rows[len(scores):])


def test_listing_report_holds_the_rows_left_after_each_filter(spark, small_dir):
    from tabpredict.plans import listing
    from tabpredict.session import report_path
    kept = listing.listing_features(spark, small_dir, listing.EARLIER_SCRAPE).count()
    report = spark.read.parquet(report_path(spark, "listing_sample")).where(F.col("snapshot_date") == listing.EARLIER_SCRAPE)
    last = report.orderBy(F.desc("reported_at")).limit(5).collect()
    assert sorted(r["step"] for r in last) == [0, 1, 2, 3, 4]
    assert [r["rows"] for r in last if r["step"] == 4] == [kept]
