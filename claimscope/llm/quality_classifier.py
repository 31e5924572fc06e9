"""Quality classifier: a small calibrated neural network on pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from claimscope.llm.batches import add_kernel_columns, document_id
from claimscope.llm.network import Network
from claimscope.llm.random_indexing import WordVectors

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    """Binary document classifier. The model is a few megabytes regardless of corpus size."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit word vectors on all `docs`, and the network on those labelled 0 or 1 in `labels`.

        The network is trained on at most `max_examples` labelled documents, sampled by id hash.
        Null labels and labels with unmatched or null ids are ignored, and rows are deduplicated. A
        document with conflicting labels appears in both classes. With no examples, scores are 0.5.
        """
        vectors = WordVectors.fit(docs)
        texts_df = docs.select(document_id(), "text")
        valid_labels = labels.select(
            document_id(), col(label_col).cast("int").alias("label")
        )
        valid_labels = (
            valid_labels.filter("label IN (0, 1)")
            .join(texts_df, "doc_id", "left_semi")
            .distinct()
        )
        hash_order = [xxhash64("doc_id", lit(seed)), "doc_id", "label"]
        sample_df = texts_df.join(
            broadcast(valid_labels.orderBy(*hash_order).limit(max_examples)), "doc_id"
        )

        def embed_batch(texts):
            return [[row.tobytes() for row in vectors.pool(texts)]]

        examples = (
            add_kernel_columns(sample_df, embed_batch, "inputs binary")
            .drop("text")
            .distinct()
        )
        examples = examples.orderBy(*hash_order, "inputs").limit(max_examples).toArrow()
        inputs = np.frombuffer(b"".join(examples["inputs"].to_pylist()), np.float32)
        inputs = inputs.reshape(-1, vectors.pooled_width).astype(np.float64)
        return cls(vectors, Network.fit(inputs, examples["label"].to_numpy(), seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the predicted probability of label 1.

        Scores depend only on each row's full text. Null text is treated as empty.
        """

        def score_batch(texts):
            return [self.network.probabilities(self.vectors.pool(texts))]

        return add_kernel_columns(docs, score_batch, "score double")
