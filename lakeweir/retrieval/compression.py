"""Product quantisation (Jégou, Douze and Schmid, 2011): each subvector is encoded as one byte."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lakeweir.functions.vectors import from_matrix, to_matrix
from lakeweir.retrieval.codebook import (
    load_codebook,
    open_codebook,
    save_codebook,
    train_codebook,
)
from lakeweir.session import cached
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable

log = logging.getLogger(__name__)

CODE_BYTES = 16

# Training stops when quantisation loses at most this fraction of the variance, or when it converges.
ERROR_SHARE = 0.18
CONVERGENCE_THRESHOLD = 0.005


class CompressedVectors:
    """Quantised vectors, stored in two tables under `location`: the trained `model` and the passage `codes`."""

    def __init__(self, spark: SparkSession, location: str):
        self.model = open_codebook(spark, f"{location}/model")
        layout = Layout({"passage_id": "bigint", "code": "binary"}, ("passage_id",))
        self.codes = LakeTable(spark, f"{location}/codes", layout)
        self.codebook = load_codebook(self.model)

    def build(self, passages: DataFrame, code_bytes: int = CODE_BYTES) -> None:
        """Train the codebook and store each passage's code. `code_bytes` must divide the vector dimension."""
        if self.codebook:
            return
        with cached(passages.select("passage_id", "embedding")) as vectors:
            codebook = self.codebook = train_codebook(
                vectors, 256, code_bytes, CONVERGENCE_THRESHOLD, ERROR_SHARE
            )

            def encode_batch(batch: pa.Array) -> pa.Array:
                return pa.array(
                    map(bytes, codebook.encode(to_matrix(batch)).astype(np.uint8)),
                    pa.binary(),
                )

            if codebook:
                if codebook.error_share > ERROR_SHARE:
                    log.warning(
                        "Codes of %d bytes lose %.2f of the variance",
                        code_bytes,
                        codebook.error_share,
                    )
                codes = vectors.withColumn(
                    "code", arrow_udf(encode_batch, "binary")("embedding")
                )
                self.codes.overwrite(codes)
                save_codebook(self.model, codebook)

    def read(self) -> DataFrame:
        """Return the codes with their reconstructed vectors in a `decoded` column."""
        codebook = self.codebook

        def decode_batch(codes: pa.Array) -> pa.Array:
            cluster_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), -1
            )
            return from_matrix(codebook.decode(cluster_ids))

        return self.codes.read().withColumn(
            "decoded", arrow_udf(decode_batch, "array<float>")("code")
        )
