"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from rowkeep.llm.batches import to_binary_array, flatten_texts
from rowkeep.llm.boosting import Booster, Forest
from rowkeep.llm.frames import (
    limit_arrow_batch_size,
    column,
    hash_sample,
    temporary_checkpoints,
    text_or_empty,
)
from rowkeep.llm.text_statistics import STATISTICS, compute_text_statistics

QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    booster: Booster = Booster(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train a model on at most `max_examples` labelled documents, sampled by a hash of their ids.

    Features are computed on the executors, so the texts are never collected to the driver. Labels other than 0 and 1,
    and labels with a null id or no matching document, are ignored. Duplicate ids yield one example with the minimum
    label. With no training examples, the model scores every text 0.5.
    """

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    doc_id = column(id_col).cast("long").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    valid_labels = labels.select(
        doc_id, column(label_col).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        sample = hash_sample(
            checkpoint(
                deduplicated_labels.join(texts.select("doc_id").distinct(), "doc_id")
            ),
            "doc_id",
            max_examples,
        )
        examples = texts.join(broadcast(sample), "doc_id").select(
            "doc_id", "label", extract_features("text").alias("row")
        )
        examples = (
            examples.groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        flatten_texts(examples["row"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, len(STATISTICS))
    )
    return booster.fit(features, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: Forest, *, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability of label 1, and `predicted`, 1 if it is at least `QUALITY_THRESHOLD`.

    The score depends only on the full text, so identical texts get the same score, as do null and empty texts.
    """

    @arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(compute_text_statistics(texts)))

    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn("score", predict_scores(text_or_empty(text_col)))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
