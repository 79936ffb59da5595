"""An inverted file (IVF) vector index that clusters passages into cells and searches only those near a question."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, lit, xxhash64

from lakeweir.functions.vectors import to_matrix
from lakeweir.retrieval.codebook import (
    Codebook,
    load_codebook,
    open_codebook,
    save_codebook,
    train_codebook,
)
from lakeweir.retrieval.search import DEFAULT_TOP_K, TopKSearch
from lakeweir.session import cached
from lakeweir.shop import ddl
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable

# Training converges once less than this fraction of passages are closer to another centroid than to their own.
ROUGH, SETTLED = 0.15, 0.04

# Retrain the centroids once the index has grown or shrunk by this factor.
RETRAINING_FACTOR = 2

# The probe count is tuned to reach this recall on a sample of questions.
TARGET_RECALL = 0.96
TUNING_SAMPLE_SIZE = 128

_DISTANCES_PER_BATCH = 1 << 20
_ENTRY_COLUMNS = {
    "passage_id": "bigint",
    "embedding": "array<float>",
    "cell_no": "int",
    "distance": "double",
}


def choose_cell_count(vector_count: int) -> int:
    """Use the square root of the vector count, which keeps both the size and the number of cells small."""
    return max(1, math.isqrt(vector_count))


class CellIndex:
    """An IVF index stored in two tables under `location`: `cells` (centroids) and `entries` (partitioned by cell)."""

    def __init__(self, spark: SparkSession, location: str):
        self.cells = open_codebook(spark, f"{location}/cells")
        self.entries = LakeTable(
            spark,
            f"{location}/entries",
            Layout(_ENTRY_COLUMNS, ("passage_id",), partition_by=("cell_no",)),
        )
        self.codebook = load_codebook(self.cells)

    def build(
        self, passages: DataFrame, cell_count: int | None = None, settle: bool = False
    ) -> None:
        """Train the centroids and assign each passage to a cell. A fully built index is updated incrementally.

        Loose convergence is enough for `search`. With `settle`, training is seeded from the passages with the lowest
        ids, improves monotonically, and continues until almost every passage is closest to its own cell's centroid.
        """
        with cached(passages.select("passage_id", "embedding")) as vectors:
            count = vectors.count()
            if (
                self.codebook
                and 1 / RETRAINING_FACTOR
                <= count / self.codebook.sizes.sum()
                <= RETRAINING_FACTOR
            ):
                if (
                    self.entries.version.notes.get("cells_version")
                    == self.cells.version.number
                ):
                    return self._update(vectors)
            cell_count = cell_count or choose_cell_count(count)
            self.codebook = train_codebook(
                vectors, cell_count, 1, SETTLED if settle else ROUGH, by_id=settle
            )
            if self.codebook:
                save_codebook(self.cells, self.codebook)
            entries = (
                _assign_cells(vectors, self.codebook)
                if self.codebook
                else self.entries.read(partitions=())
            )
            self.entries.overwrite(
                entries, {"cells_version": self.cells.version.number, "probes": {}}
            )

    def tune(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> None:
        """Tune the probe count for a top-`k` search, unless one is already stored for the current entries."""
        probe_counts = self.entries.version.notes.get("probes", {})
        if not self.codebook or str(k) in probe_counts:
            return
        sample = (
            questions.select("question_id", "embedding")
            .orderBy(xxhash64("question_id"))
            .limit(TUNING_SAMPLE_SIZE)
        )
        sample = sample.toArrow().sort_by("question_id")
        if not len(sample):
            return
        exact_search = TopKSearch("question_id", ["passage_id"], k)
        hits = exact_search.run(
            questions.sparkSession.createDataFrame(sample),
            self.entries.read().drop("distance"),
        ).toArrow()
        question_indices = np.searchsorted(
            sample["question_id"].to_numpy(), hits["question_id"].to_numpy()
        )
        cell_ranks = np.argsort(
            _rank_cells_by_distance(self.codebook, sample["embedding"]), axis=1
        )
        hit_cell_ranks = cell_ranks[question_indices, hits["cell_no"].to_numpy()]
        self.entries.note(
            {
                "probes": {
                    **probe_counts,
                    str(k): int(
                        np.quantile(hit_cell_ranks, TARGET_RECALL, method="higher")
                    )
                    + 1,
                }
            }
        )

    def probes(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return one row per question and `cell_no` to probe. An untuned index probes every cell."""
        cell_no = lit(0)
        if codebook := self.codebook:
            cell_sizes = np.zeros(codebook.sizes.shape[1], np.int64)
            for cell, count in self.entries.read().groupBy("cell_no").count().collect():
                cell_sizes[cell] = count
            nprobe = self.entries.version.notes.get("probes", {}).get(
                str(k), len(cell_sizes)
            )
            cell_no = explode(
                _make_probe_selector(codebook, cell_sizes, nprobe, k)("embedding")
            )
        return questions.select("question_id", "embedding", cell_no.alias("cell_no"))

    def search(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the `k` nearest passages in each question's probed cells, with exact distances."""
        search = TopKSearch("question_id", ["passage_id"], k, within="cell_no")
        return search.run(
            self.probes(questions, k), self.entries.read().drop("distance")
        )

    def _update(self, vectors: DataFrame) -> None:
        stored = self.entries.read().select(*vectors.columns)
        upserts = vectors.join(stored, vectors.columns, "left_anti")
        deletes = stored.join(vectors, "passage_id", "left_anti")
        if not upserts.union(deletes).isEmpty():
            self.entries.patch(
                _assign_cells(upserts, self.codebook), deletes, notes={"probes": {}}
            )


def _assign_cells(vectors: DataFrame, codebook: Codebook) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["embedding"])
            codes = codebook.encode(matrix)
            distances = np.linalg.norm(matrix - codebook.decode(codes), axis=1)
            yield pa.record_batch(
                [*batch.columns, codes[:, 0].astype(np.int32), distances],
                list(_ENTRY_COLUMNS),
            )

    return vectors.mapInArrow(assign, ddl(_ENTRY_COLUMNS))


def _rank_cells_by_distance(codebook: Codebook, questions: pa.Array) -> np.ndarray:
    centroids = codebook.centres[0]
    return np.argsort(
        (centroids**2).sum(axis=1) - 2 * to_matrix(questions) @ centroids.T,
        axis=1,
        kind="stable",
    )


def _make_probe_selector(
    codebook: Codebook, cell_sizes: np.ndarray, nprobe: int, k: int
):
    """Build a UDF that selects each question's `nprobe` nearest cells, or more if needed to cover `k` passages."""
    batch_size = max(1, _DISTANCES_PER_BATCH // len(cell_sizes))

    def select_probes(questions: pa.Array) -> pa.Array:
        probes = []
        for start in range(0, len(questions), batch_size):
            for cells in _rank_cells_by_distance(
                codebook, questions[start : start + batch_size]
            ):
                probes.append(
                    cells[
                        : max(
                            nprobe, np.searchsorted(cell_sizes[cells].cumsum(), k) + 1
                        )
                    ].tolist()
                )
        return pa.array(probes, pa.list_(pa.int64()))

    return arrow_udf(select_probes, "array<bigint>")
