"""Save and load trained models, so that one application can train and later ones can score new documents consistently.

Each model is written to a new Parquet directory on any file system Spark can access. Its ``parameters`` table has one
row per array, serialized in NumPy's ``.npy`` format. Nothing is pickled, so loading a model never executes its code.
"""

from __future__ import annotations

import io
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from shoptrail.llm.arrays import build_binary_array, flatten_bytes
from shoptrail.llm.language_model import LanguageModel, Vocabulary
from shoptrail.llm.line_crf import LineModel
from shoptrail.llm.log_bilinear import LogBilinear
from shoptrail.llm.toxicity import ClassifierChain, CategoryClassifier
from shoptrail.llm.word_trees import WordTrees

# Weights are only valid for the features they were trained on, so bump the version whenever the features change.
_CHAIN = "toxicity chain v1"
_LINE_MODEL = "line model v1"
_LANGUAGE_MODEL = "language model v2"


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    classifiers = chain.links
    parameters = {
        **_serialize_words(chain.features),
        "categories": [clf.category for clf in classifiers],
        "feature_weights": [clf.feature_weights for clf in classifiers],
        "chain_weights": [
            np.pad(clf.chain_weights, (0, len(classifiers) - i))
            for i, clf in enumerate(classifiers)
        ],
        "biases": [clf.bias for clf in classifiers],
    }
    _write(spark, path, _CHAIN, parameters)


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    parameters = _read(spark, path, _CHAIN)
    classifiers = (
        CategoryClassifier(
            category,
            parameters["feature_weights"][i],
            parameters["chain_weights"][i, :i],
            bias,
        )
        for i, (category, bias) in enumerate(
            zip(parameters["categories"].tolist(), parameters["biases"])
        )
    )
    return ClassifierChain(_deserialize_words(parameters), tuple(classifiers))


def save_line_model(spark: SparkSession, model: LineModel, path: str) -> None:
    _write(spark, path, _LINE_MODEL, asdict(model))


def load_line_model(spark: SparkSession, path: str) -> LineModel:
    return LineModel(**_read(spark, path, _LINE_MODEL))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model, with the word counts as a separate table written by the executors.

    The counts are written first so that a partially saved model fails to load.
    """
    model.counts.write.parquet(f"{path}/counts")
    parameters = {
        **_serialize_words(model.vocabulary.words),
        "totals": [model.tokens, model.distinct_tokens],
        "counts": model.vocabulary.counts,
        "masses": model.vocabulary.masses,
        "unigram": model.network.unigram,
        "state": model.network.state,
        **_serialize_words(model.tree_words, "tree_word"),
        **{f"tree_{name}": values for name, values in asdict(model.trees).items()},
    }
    _write(spark, path, _LANGUAGE_MODEL, parameters)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    parameters = _read(spark, path, _LANGUAGE_MODEL)
    vocabulary = Vocabulary(
        _deserialize_words(parameters), parameters["counts"], parameters["masses"]
    )
    network = LogBilinear(parameters["unigram"], parameters["state"])
    trees = WordTrees(
        *(parameters[f"tree_{field.name}"] for field in fields(WordTrees))
    )
    counts_df = spark.read.parquet(f"{path}/counts")
    return LanguageModel(
        counts_df,
        *parameters["totals"].tolist(),
        vocabulary,
        network,
        _deserialize_words(parameters, "tree_word"),
        trees,
    )


def _serialize_words(words: pa.Array, prefix: str = "word") -> dict[str, np.ndarray]:
    content, offsets = flatten_bytes(words)
    return {
        f"{prefix}_bytes": np.frombuffer(content, np.uint8),
        f"{prefix}_bounds": offsets,
    }


def _deserialize_words(
    parameters: dict[str, np.ndarray], prefix: str = "word"
) -> pa.Array:
    return build_binary_array(
        parameters[f"{prefix}_bytes"].tobytes(), parameters[f"{prefix}_bounds"]
    )


def _write(
    spark: SparkSession, path: str, model_type: str, parameters: dict[str, ArrayLike]
) -> None:
    rows = []
    for name, values in parameters.items():
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        rows.append({"kind": model_type, "name": name, "content": buffer.getvalue()})
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
        f"{path}/parameters"
    )


def _read(spark: SparkSession, path: str, model_type: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(f"{path}/parameters").collect()
    if {row.kind for row in rows} != {model_type}:
        raise ValueError(f"{path} holds no {model_type}")
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False)[()]
        for row in rows
    }
