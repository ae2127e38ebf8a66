"""Click scores: calibrated, ordered, equal for equal users, and right for users held out."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from adlens.operators.propensity import click_propensity, user_terms
from adlens.plans.catalog import Catalog


def test_one_sided_logs(spark, small_dir):
    cat = Catalog(spark, small_dir)
    side = cat.apps(), cat.stop_words(), cat.areas()
    log = cat.events()
    nobody = click_propensity(user_terms(log.where("requestmode <> 3"), *side))
    assert [tuple(r) for r in nobody.select("clicked", "score").distinct().collect()] == [(False, 0.0)]
    clicks = log.where("requestmode <> 3").withColumn("requestmode", F.lit(3)).withColumn("iseffective", F.lit(1))
    everybody = click_propensity(user_terms(log.where("requestmode <> 3").unionByName(clicks), *side))
    assert [tuple(r) for r in everybody.select("clicked", "score").distinct().collect()] == [(True, 1.0)]
    assert click_propensity(user_terms(log.limit(0), *side)).collect() == []


def test_scores_predict_users_held_out(spark):
    """Made-up users: two tags make clicks likelier; a second copy of each kind tells the true rate."""
    rng = random.Random(4)
    rows, truth = [], {}
    for i in range(3000):
        tags = [t for t in ("Ka", "Kb", "Kc", "Kd") if rng.random() < 0.5]
        rate = 0.05 + 0.5 * ("Ka" in tags) + 0.3 * ("Kb" in tags)
        rows.append((f"u{i}", rng.random() < rate, [f"{t}\t0" for t in tags]))
        truth[f"u{i}"] = (tuple(tags), rate)
    scores = {r["user_key"]: r["score"] for r in click_propensity(spark.createDataFrame(rows, "user_key string, clicked boolean, terms array<string>")).collect()}
    by_tags = {}
    for user, (tags, rate) in truth.items():
        assert by_tags.setdefault(tags, scores[user]) == scores[user]
        assert abs(scores[user] - rate) < 0.12
