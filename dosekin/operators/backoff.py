"""A count-based multiclass backoff classifier for categorical features.

A context is a combination of features, such as form and route. For every value of every context the
model stores the most frequent label and a confidence, so the model is a table and prediction is a join.
Specific contexts are precise but their values are often unseen, so general contexts act as a fallback.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup, most_frequent, total
from dosekin.sources.workspace import materialize

Contexts = Sequence[Sequence[str]]

# Pseudocount given to a context's overall reliability when smoothing the confidence of each value.
PRIOR_WEIGHT = 2


@dataclass(frozen=True)
class BackoffModel:
    """A fitted model. ``votes`` holds a ``label`` and its ``evidence`` per observed ``context`` and ``value``."""

    contexts: Contexts
    votes: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, contexts: Contexts
    ) -> "BackoffModel":
        """Count labels per context value and estimate the reliability of each context.

        Reliability is the probability that two examples with the same context value share a label. It
        acts as a prior: rare values are smoothed toward it, while frequent ones rely on their own counts.
        """
        count = F.col("count")
        n_others = F.sum("count") - 1
        agreement = F.try_divide(F.sum(count * (count - 1.0)) / F.sum(count), n_others)
        value_stats = (
            examples.select(
                F.col(label_col).alias("label"), _explode_contexts(contexts)
            )
            .groupBy("context", "value", "label")
            .count()
            .groupBy("context", "value")
            .agg(
                most_frequent("label", "count").alias("label"),
                (F.max(count) - 1).alias("n_agreeing"),
                n_others.alias("n_others"),
                agreement.alias("agreement"),
            )
            .transform(materialize, "tallies")
        )
        smoothed = (total("agreement") + 1) / (F.count("agreement") + 2)
        reliabilities = value_stats.groupBy("context").agg(
            (F.floor(smoothed * 1e6) / 1e6).alias("reliability")
        )
        confidence = (F.col("n_agreeing") + PRIOR_WEIGHT * F.col("reliability")) / (
            F.col("n_others") + PRIOR_WEIGHT
        )
        # Integer sums are order-independent, which keeps predictions deterministic.
        evidence = F.round(-F.log1p(-confidence) * 1e6).cast("bigint").alias("evidence")
        # Safe to broadcast: there is one row per context, regardless of the number of examples.
        votes = value_stats.join(F.broadcast(reliabilities), "context")
        return cls(contexts, votes.select("context", "value", "label", evidence))

    def predict(self, df: DataFrame, key_col: str, prediction_col: str) -> DataFrame:
        """Add the label with the most evidence, or null if no context matches. ``key_col`` must be unique in ``df``."""
        predictions = (
            df.select(key_col, _explode_contexts(self.contexts))
            .transform(lookup, self.votes, ["context", "value"], how="inner")
            .groupBy(key_col, "label")
            .agg(F.sum("evidence").alias("evidence"))
            .groupBy(key_col)
            .agg(most_frequent("label", "evidence").alias(prediction_col))
        )
        return df.join(predictions, key_col, "left")


def _explode_contexts(contexts: Contexts) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each feature.
    context_hashes = (
        F.xxhash64(F.lit(0), *features, *(F.isnull(feature) for feature in features))
        for features in contexts
    )
    return F.posexplode(F.array(*context_hashes)).alias("context", "value")
