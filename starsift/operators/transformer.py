"""Classifier backed by a pretrained binary transformer model. Requires ``onnxruntime`` and ``tokenizers``."""

import json
import os
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from starsift.operators.classifier import (
    BATCH_SIZE,
    MAX_TOKENS,
    Classifier,
    Predict,
    batch_classifier,
)
from starsift.plans.scratch import create_scratch_dir
from starsift.sources import files

# Standard file names for a sequence classifier exported to ONNX.
GRAPH_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"


def _distribute_model(spark: SparkSession, model_dir: str) -> str:
    """Distribute the ONNX graph and any external weights to the executors and return the graph's SparkFiles name."""
    # Distributed files share one directory, so each graph needs a unique name.
    graph_name = f"{uuid.uuid4().hex}.onnx"
    graph_path = files.join(create_scratch_dir(spark, "model"), graph_name)
    files.copy(spark, files.join(model_dir, GRAPH_FILE), graph_path)
    model_files = [
        name
        for name in files.list_names(spark, model_dir)
        if name.startswith(GRAPH_FILE)
    ]
    for path in (
        graph_path,
        *(files.join(model_dir, name) for name in model_files if name != GRAPH_FILE),
    ):
        spark.sparkContext.addFile(files.qualify_path(spark, path))
    return graph_name


def transformer_classifier(
    spark: SparkSession,
    model_dir: str,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
    skip_failures: bool = False,
) -> Classifier:
    """Build a classifier from the model in ``model_dir``, truncating each review to ``max_tokens`` model tokens.

    The directory can be on any storage Spark can read. The graph is distributed as a file, so it can be any size.
    Inference is slow, so lower ``spark.sql.files.maxPartitionBytes`` until a failed task is cheap to retry.
    """
    graph_name = _distribute_model(spark, model_dir)
    tokenizer_bc = spark.sparkContext.broadcast(
        files.read_text(spark, files.join(model_dir, TOKENIZER_FILE))
    )
    id2label = json.loads(files.read_text(spark, files.join(model_dir, CONFIG_FILE)))[
        "id2label"
    ]
    labels = [id2label[str(index)] for index in range(len(id2label))]

    def load_model() -> Predict:
        import onnxruntime
        from tokenizers import Tokenizer

        # Spark already runs a task per core, so limit both libraries' threads to avoid CPU oversubscription.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        onnx_session = onnxruntime.InferenceSession(SparkFiles.get(graph_name), options)
        return transformer_predictor(
            onnx_session, Tokenizer.from_str(tokenizer_bc.value), labels, max_tokens
        )

    return batch_classifier(load_model, batch_size, skip_failures)


def transformer_predictor(
    onnx_session, tokenizer, labels: Sequence[str], max_tokens: int = MAX_TOKENS
) -> Predict:
    """Build a batch prediction function from an ONNX session and its tokenizer. ``labels`` must be in logit order."""
    tokenizer.enable_truncation(max_tokens)
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    input_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_names = [model_input.name for model_input in onnx_session.get_inputs()]

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        encoded = tokenizer.encode_batch(texts)
        inputs = {
            name: np.array(
                [getattr(enc, input_attrs[name]) for enc in encoded], np.int64
            )
            for name in input_names
        }
        logits = onnx_session.run(None, inputs)[0].astype(np.float64)
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (labels[label_id], score)
            for label_id, score in zip(logits.argmax(axis=1), confidence)
        ]

    return predict
