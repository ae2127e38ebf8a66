"""How likely each user is to click, learned from the tags of their other events.

A user's terms are the tags that they carry, each with the magnitude of its weight (1, 2-3,
4-7, …). Terms are hashed into a sparse vector of fixed width, and a logistic regression
fits the share of clickers. Its intercept is free, so scores add up to the number of users
who clicked: they can be read as probabilities.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.profiles import identified_events, user_profiles
from adlens.session import checkpointed


def user_terms(log: DataFrame, apps: DataFrame, stop_words: DataFrame | None, areas: DataFrame) -> DataFrame:
    """(user_key, clicked, terms) of every user with an event that is no click.

    Clicks give the target only. The list of a user is as long as their distinct tags,
    however many events they have.
    """
    profiles = user_profiles(log.where(F.col("requestmode") != 3), apps, stop_words, areas)
    magnitude = F.floor(F.log2(F.col("weight") + 0.5)).cast("string")
    users = profiles.groupBy("user_key").agg(F.collect_list(F.concat("tag", F.lit("\t"), magnitude)).alias("terms"))
    clickers = identified_events(log.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1))).select("user_key").distinct()
    joined = users.join(clickers.withColumn("_clicked", F.lit(True)), "user_key", "left")
    return joined.select("user_key", F.coalesce("_clicked", F.lit(False)).alias("clicked"), "terms")


def click_propensity(users: DataFrame, n_features: int = 1 << 14, regularization: float = 1e-3, max_iter: int = 50) -> DataFrame:
    """(user_key, clicked, score) from `user_terms`; equal terms give equal scores.

    If every user clicked, all scores are 1; if none did, 0.
    """
    users = checkpointed(users)
    share = users.agg(F.avg(F.col("clicked").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return users.select("user_key", "clicked", F.lit(share).cast("double").alias("score"))
    hashed = HashingTF(numFeatures=n_features, binary=True, inputCol="terms", outputCol="features").transform(users)
    hashed = hashed.withColumn("label", F.col("clicked").cast("double"))
    model = LogisticRegression(regParam=regularization, standardization=False, maxIter=max_iter).fit(hashed)
    return model.transform(hashed).select("user_key", "clicked", vector_to_array("probability")[1].alias("score"))
