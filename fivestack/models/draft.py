"""The chance of winning, given the ten heroes picked."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.models.features import dot, hero_vectors
from fivestack.operators.matches import mark_history
from fivestack.operators.teams import full_drafts
from fivestack.schema import NO_HERO

# How far one hero is expected to move the log odds: the standard deviation of the weights' prior.
HERO_EFFECT = 0.25

_MAX_LOG_ODDS = 20.0


def _build_examples(drafts: DataFrame) -> DataFrame:
    """Each draft as one side sees it: ``features`` of 1 for its heroes and -1 for the opponents.

    Playing as radiant counts like one more hero, under the unused id ``NO_HERO``. Half of the
    history is seen from the dire side, so that this feature varies and can be learnt like the rest.
    """
    as_radiant = ~F.col("is_history") | (F.xxhash64("match_id", "match_seq_num") < 0)
    on_one_side = F.concat(
        F.array_except("radiant", "dire"), F.array_except("dire", "radiant")
    )

    def sign(hero: Column) -> Column:
        return F.when(F.array_contains("dire", hero) == as_radiant, -1).otherwise(1)

    return hero_vectors(
        drafts.withColumn("heroes", F.array_prepend(F.sort_array(on_one_side), NO_HERO))
        .withColumn("weights", F.transform("heroes", sign))
        .withColumn("label", (F.col("radiant_win") == as_radiant).cast("double"))
        .drop("radiant", "dire")
    )


def forecast_matches(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression to the drafts before ``cutoff`` and score those from then on.

    ``win_probability`` is the chance that radiant wins. A hero without history counts as average.
    """
    shown = ["match_id", "match_seq_num", "radiant_win"]
    drafts = full_drafts(mark_history(matches, cutoff))
    examples = _build_examples(drafts.select(*shown, "is_history", "radiant", "dire"))
    history = examples.filter("is_history")
    later = examples.filter("NOT is_history")
    history_size = history.count()
    if not history_size:
        return later.select(*shown, F.lit(0.5).alias("win_probability"))

    regression = LogisticRegression(
        regParam=1 / (HERO_EFFECT**2 * history_size),
        fitIntercept=False,
        standardization=False,
        tol=1e-4,
    )
    # Only the coefficients go to the tasks. The fitted model holds on to the session, which cannot
    # always be serialised.
    log_odds = dot("features", regression.fit(history).coefficients.toArray())
    bounded = F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds))
    return later.select(*shown, (1 / (1 + F.exp(-bounded))).alias("win_probability"))
