"""Exact top-k search over a table of items for a table of questions, without materializing their cross join.

Each task scores its items against the questions in NumPy and keeps the top `k` per question, so only those
candidates are shuffled. Up to a size threshold, the questions are broadcast to avoid shuffling the items.
Above it, both sides are hash-partitioned into blocks of bounded size and cogrouped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeweir.functions.vectors import to_matrix
from lakeweir.operators.joins import skew_aware_join
from lakeweir.session import cached, materialize

DEFAULT_TOP_K = 4

# Costs are compared at six decimal places, so two costs within the margin may tie after rounding.
DECIMALS = 6
TIE_MARGIN = 2 * 10.0**-DECIMALS

# Broadcast the questions if their feature arrays total at most this many elements (16 MB of vectors).
BROADCAST_FEATURES = 4_000_000

# Maximum number of `within` values pushed down to the scan as a filter, which skips other groups' files.
MAX_PUSHDOWN_GROUPS = 4096

# Blocks are large enough that shuffle overhead is small compared with the cost of scoring.
QUESTIONS_PER_BLOCK = 8192
ITEMS_PER_BLOCK = 32_768

# Limit the size of the matrices that a task holds in memory at once.
_QUESTIONS_PER_TILE = 256
_ITEMS_PER_TILE = 8192
_ITEM_BYTES_PER_TILE = 1 << 20
_PAIRS_PER_BATCH = 4096

# Parallel arrays of question indices, item indices and costs. A lower cost is a better match.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes question features, item features and k; returns pairs covering each question's top k, including ties.
Scorer = Callable[[pa.Array, pa.Array, int], Pairs]


def round_half_up(values: np.ndarray) -> np.ndarray:
    """Round non-negative values half up to the precision used to compare matches."""
    return np.floor(values * 10**DECIMALS + 0.5) / 10**DECIMALS


def kth_smallest_upper_bound(costs: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound, usually exact, on each row's k-th smallest cost.

    Takes the k-th smallest of the column-group minima, which is much faster than an exact selection.
    """
    num_rows, num_columns = costs.shape
    num_groups = min(num_columns, 64 * k)
    minima = (
        costs[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .min(axis=1)
    )
    kth_index = min(k, num_groups) - 1
    return np.partition(minima, kth_index, axis=1)[:, kth_index]


def euclidean_scorer(
    question_vectors: pa.Array, item_vectors: pa.Array, k: int
) -> Pairs:
    """Select candidates by matrix multiplication, then compute their distances from element-wise differences."""
    questions = to_matrix(question_vectors)
    items = to_matrix(item_vectors)
    question_sq_norms = (questions**2).sum(axis=1)
    partial_sq_dist = (-2 * questions) @ items.T
    partial_sq_dist += (items**2).sum(axis=1)
    kth_sq_dist = np.maximum(
        kth_smallest_upper_bound(partial_sq_dist, k) + question_sq_norms, 0
    )
    # Allow for floating-point error in the matrix multiplication.
    tolerance = 1e-11 * (question_sq_norms + kth_sq_dist)
    threshold = (np.sqrt(kth_sq_dist + tolerance) + TIE_MARGIN) ** 2 + tolerance
    rows, columns = np.divmod(
        np.flatnonzero(partial_sq_dist <= (threshold - question_sq_norms)[:, None]),
        len(items),
    )
    distances = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        distances[batch] = np.linalg.norm(
            questions[rows[batch]] - items[columns[batch]], axis=1
        )
    return rows, columns, round_half_up(distances)


@dataclass(frozen=True)
class TopKSearch:
    """Top-k search on the `features` array column of both inputs. If set, `within` acts as an equi-join key.

    Ties are broken by ascending `item_key`. The remaining item columns are returned with each hit.
    """

    question_key: str
    item_key: Sequence[str]
    k: int = DEFAULT_TOP_K
    within: str | None = None
    features: str = "embedding"
    scorer: Scorer = euclidean_scorer
    cost: str = "distance"

    def run(self, questions: DataFrame, items: DataFrame) -> DataFrame:
        """Return the top `k` items for each question, with a 1-based `hit_rank`."""
        group = (
            col(self.within).cast("bigint") if self.within else lit(0).cast("bigint")
        )
        payload = items.drop(self.features, *([self.within] if self.within else []))
        fields = [
            questions.schema[self.question_key],
            *payload.schema,
            StructField(self.cost, DoubleType()),
        ]
        schema = StructType(fields).toNullable()
        questions = questions.select(
            self.question_key, self.features, group.alias("_group")
        ).dropna(subset="_group")
        items = items.select(*payload.columns, self.features, group.alias("_group"))

        with cached(questions):
            # For features that contain strings, such as terms, estimate one element per four bytes.
            has_text = "string" in dict(questions.dtypes)[self.features]
            num_elements = (
                octet_length(to_json(self.features)) / 4
                if has_text
                else F.size(self.features)
            )
            total_elements = questions.select(F.sum(num_elements + 1)).first()[0] or 0
            if total_elements <= BROADCAST_FEATURES:
                candidates = self._against_broadcast(questions.toArrow(), items, schema)
            else:
                candidates = self._in_blocks(
                    materialize(questions, "questions"), items, schema
                )

        rank = row_number().over(
            Window.partitionBy(self.question_key).orderBy(self.cost, *self.item_key)
        )
        ranked = candidates.select(
            self.question_key, rank.alias("hit_rank"), *payload.columns, self.cost
        )
        return ranked.where(col("hit_rank") <= self.k)

    def _against_broadcast(
        self, questions: pa.Table, items: DataFrame, schema: StructType
    ) -> DataFrame:
        groups = questions["_group"].unique().to_pylist()
        predicate = (
            col("_group").isin(groups)
            if len(groups) <= MAX_PUSHDOWN_GROUPS
            else col("_group").isNotNull()
        )
        broadcast_questions = items.sparkSession.sparkContext.broadcast(questions)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from self._best(
                broadcast_questions.value, batches, to_arrow_schema(schema)
            ).to_batches()

        return items.where(predicate).mapInArrow(search_partition, schema)

    def _in_blocks(
        self, questions: DataFrame, items: DataFrame, schema: StructType
    ) -> DataFrame:
        def count_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
            return rows.groupBy("_group").agg(ceil(count("*") / size).alias(name))

        def assign_blocks(
            rows: DataFrame, key: Sequence[str], block_col: str, other_block_col: str
        ) -> DataFrame:
            """Hash each row to one block on its own side and replicate it for every block on the other side."""
            with_counts = skew_aware_join(
                rows, grid, ["_group"], "inner", spread_by=key
            )
            assigned = with_counts.withColumn(
                block_col, pmod(xxhash64(*key), col(block_col))
            )
            return assigned.withColumn(
                other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
            )

        def search_block(question_block: pa.Table, item_block: pa.Table) -> pa.Table:
            return self._best(
                question_block, item_block.to_batches(), to_arrow_schema(schema)
            )

        question_block_counts = count_blocks(
            questions, QUESTIONS_PER_BLOCK, "_question_block"
        )
        grid = materialize(
            question_block_counts.join(
                count_blocks(items, ITEMS_PER_BLOCK, "_item_block"), "_group"
            ),
            "grid",
        )
        block_key = ["_group", "_question_block", "_item_block"]
        question_blocks = assign_blocks(
            questions, [self.question_key], "_question_block", "_item_block"
        ).groupBy(*block_key)
        item_blocks = assign_blocks(
            items, self.item_key, "_item_block", "_question_block"
        ).groupBy(*block_key)
        return question_blocks.cogroup(item_blocks).applyInArrow(search_block, schema)

    def _best(
        self, questions: pa.Table, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> pa.Table:
        """Return the top `k` items for each question, holding one item batch in memory at a time."""
        questions_by_group = _group_row_indices(questions["_group"])
        sort_keys = [
            (name, "ascending")
            for name in (self.question_key, self.cost, *self.item_key)
        ]
        top_k = schema.empty_table()
        for batch in batches:
            item_order = pc.sort_indices(
                batch, [(name, "ascending") for name in self.item_key]
            ).to_numpy()
            tiles = list(
                self._score_tiles(questions, questions_by_group, batch, item_order)
            )
            if tiles:
                question_idx, item_idx, costs = _select_top_k_pairs(
                    *map(np.concatenate, zip(*tiles)), self.k
                )
                payload = batch.select(schema.names[1:-1]).take(item_order[item_idx])
                hits = pa.table(
                    [
                        questions[self.question_key].take(question_idx),
                        *payload.columns,
                        costs,
                    ],
                    schema=schema,
                )
                top_k = pa.concat_tables([top_k, hits]).sort_by(sort_keys)
                top_k = top_k.filter(
                    _first_k_per_key_mask(top_k[self.question_key].to_numpy(), self.k)
                )
        return top_k

    def _score_tiles(
        self,
        questions: pa.Table,
        questions_by_group: dict[int, np.ndarray],
        items: pa.RecordBatch,
        item_order: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield each tile's top-k pairs, copying one tile of items at a time. Item indices point into `item_order`."""
        items_in_budget = (
            _ITEM_BYTES_PER_TILE * len(items) // max(items[self.features].nbytes, 1)
        )
        tile_size = min(max(items_in_budget, 1), _ITEMS_PER_TILE)
        for group, positions in _group_row_indices(
            items["_group"].take(item_order)
        ).items():
            for item_idx in (
                _split_into_tiles(positions, tile_size)
                if group in questions_by_group
                else ()
            ):
                item_features = items[self.features].take(item_order[item_idx])
                for question_idx in _split_into_tiles(
                    questions_by_group[group], _QUESTIONS_PER_TILE
                ):
                    question_features = (
                        questions[self.features].take(question_idx).combine_chunks()
                    )
                    rows, columns, costs = self.scorer(
                        question_features, item_features, self.k
                    )
                    yield _select_top_k_pairs(
                        question_idx[rows], item_idx[columns], costs, self.k
                    )


def _select_top_k_pairs(
    question_idx: np.ndarray, item_idx: np.ndarray, costs: np.ndarray, k: int
) -> Pairs:
    """Return the `k` lowest-cost pairs for each question, breaking ties by ascending item index."""
    order = np.lexsort((item_idx, costs, question_idx))
    top_k = order[_first_k_per_key_mask(question_idx[order], k)]
    return question_idx[top_k], item_idx[top_k], costs[top_k]


def _group_row_indices(groups: pa.Array | pa.ChunkedArray) -> dict[int, np.ndarray]:
    values = groups.to_numpy()
    order = np.argsort(values, kind="stable")
    group_keys, starts = np.unique(values[order], return_index=True)
    return dict(zip(group_keys.tolist(), np.split(order, starts[1:])))


def _split_into_tiles(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(rows, -(-len(rows) // size))


def _first_k_per_key_mask(sorted_keys: np.ndarray, k: int) -> np.ndarray:
    mask = np.ones(len(sorted_keys), dtype=bool)
    mask[k:] = sorted_keys[k:] != sorted_keys[:-k]
    return mask
