"""Near-duplicate detection using SimHash (Charikar 2002) and BK-tree search.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance r differ in at most
r bit blocks (Manku, Jain and Das Sarma 2007), so bucketing on each combination of all but r blocks
puts every matching pair in at least one shared bucket. Buckets are range-partitioned into shards
of bounded size, and a BK-tree is built and searched locally for each shard. When a bucket spans
multiple shards, their trees are matched with a broadcast join, or with a shuffle join if they
exceed the broadcast size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from mindgauge.llm.arrays import run_start_mask
from mindgauge.llm.bk_trees import Forest
from mindgauge.llm.blocks import add_columns, iter_row_blocks
from mindgauge.llm.components import connected_components
from mindgauge.llm.tables import deduplicate_by_key, salted_join, exclude_keys
from mindgauge.llm.words import Words
from mindgauge.operators.bounded import broadcast_if_small
from mindgauge.sources.scratch import stash

_HASH_SEED = 42
_MEAN_BUCKET_SIZE = 64
_EDGE_FIELDS = [("first", pa.int64()), ("second", pa.int64())]
_TREE_FIELDS = [
    ("mask", pa.int64()),
    ("bucket", pa.int64()),
    ("lowest", pa.int64()),
    ("ones", pa.int64()),
    ("zeros", pa.int64()),
    ("values", pa.list_(pa.int64())),
    ("parents", pa.list_(pa.int64())),
]
_EDGE_OR_TREE_SCHEMA = pa.schema(_EDGE_FIELDS + _TREE_FIELDS)


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within Hamming distance `max_distance`."""

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 2048

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace a `fingerprint` column with the 64-bit SimHash of the full `text`.

        A bit is set if it is set in the XXH64 of more than half of the shingles, counting repeats.
        Words are split on ASCII whitespace and ASCII letters are lowercased. A text with too few
        words forms a single shingle. Null texts and texts without words have fingerprint 0.
        """
        return add_columns(docs, "fingerprint bigint", self._fingerprint_block)

    def group(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` for each row.

        `component_id` is the smallest id in the connected component. Texts without words are
        matched like any others. Rows with a null id are not matched and get a null component.
        """
        ids_and_texts = docs.select(col("doc_id").cast("bigint"), "text")
        fingerprints = stash(self.fingerprint(ids_and_texts).drop("text"))
        min_id = F.min("doc_id").alias("node")
        nodes = stash(fingerprints.dropna().groupBy("fingerprint").agg(min_id))
        pairs = stash(self.links(nodes.select("fingerprint")))
        # Pairs form star graphs centred on `second`, so only that join key can be skewed.
        edges = salted_join(pairs, nodes.toDF("second", "root"), ["second"])
        edges = edges.join(nodes.toDF("first", "node"), "first")
        roots = connected_components(edges.select("node", "root"))
        components = nodes.join(roots, "node", "left")
        components = components.select(
            "fingerprint", coalesce("root", "node").alias("root")
        )
        component_id = when(col("doc_id").isNotNull(), col("root")).alias(
            "component_id"
        )
        clustered = salted_join(fingerprints, components, ["fingerprint"], "left")
        return clustered.select("doc_id", "fingerprint", component_id)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns.

        Duplicate ids resolve to the row with the greatest text. Rows with a null id are kept.
        """
        docs = deduplicate_by_key(docs, "doc_id", "text")
        duplicate_ids = (
            self.group(docs).where("doc_id != component_id").select("doc_id")
        )
        return exclude_keys(docs, broadcast_if_small(duplicate_ids), "doc_id")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (first, second) edges that connect all near-duplicate fingerprints.

        The input should be a materialized table of distinct `fingerprint` values.
        """
        masks = array(
            *(lit(mask).cast("bigint") for mask in self._masks(fingerprints.count()))
        )
        sort_keys = "mask", "bucket", "fingerprint"
        bucketed = (
            fingerprints.withColumn("mask", explode(masks))
            .withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shard_results = stash(
            bucketed.mapInArrow(
                self._search_shards, from_arrow_schema(_EDGE_OR_TREE_SCHEMA)
            )
        )
        trees = shard_results.drop("first", "second").dropna()
        # Bits that are constant within both shards give a lower bound on their Hamming distance.
        join_condition = expr(
            "probe.mask = tree.mask AND probe.bucket = tree.bucket AND probe.lowest > tree.lowest "
            "AND bit_count((probe.ones & tree.zeros) | (probe.zeros & tree.ones)) "
            f"<= {self.max_distance}"
        )
        shard_pairs = trees.alias("probe").join(
            broadcast_if_small(trees).alias("tree"), join_condition
        )
        shard_pairs = shard_pairs.selectExpr(
            "probe.values AS probes", "tree.values", "tree.parents"
        )
        cross_shard_edges = shard_pairs.mapInArrow(
            self._search_sisters, "first bigint, second bigint"
        )
        return shard_results.select("first", "second").dropna().union(cross_shard_edges)

    def _masks(self, n_fingerprints: int) -> list[int]:
        """Return the fewest masks that keep buckets small without missing any matching pair."""
        for n_blocks in range(self.max_distance + 1, self.max_distance + 5):
            n_key_blocks = n_blocks - self.max_distance
            if n_fingerprints <= _MEAN_BUCKET_SIZE * 2 ** (
                64 * n_key_blocks // n_blocks
            ):
                break
        blocks = [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ]
        masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _fingerprint_block(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.between_spaces(pc.ascii_lower(texts))
        data, offsets = words.joined()
        shingles = words.shingles(self.shingle_words, at_least_one=True)
        text_indices, starts, stops = (
            column[shingles.stops > shingles.firsts] for column in shingles
        )
        ranges = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
        hashes = np.array(
            [xxh64_intdigest(data[a:b], _HASH_SEED) for a, b in ranges], "<u8"
        )
        votes_by_byte = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)
        votes = [
            np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ votes_by_byte
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return [np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8")]

    def _search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges within each shard, plus the trees of buckets that may span shards."""
        for block in iter_row_blocks(batches, self.shard_size):
            masks = block["mask"].to_numpy()
            buckets = block["bucket"].to_numpy()
            values = block["fingerprint"].to_numpy()
            is_bucket_start = run_start_mask(masks, buckets)
            roots = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
            forest = Forest.grow(values, roots)
            edges = zip(*forest.links(values, roots, self.max_distance))
            rows = [{"first": first, "second": second} for first, second in edges]
            for root in {roots[0], roots[-1]}:
                tree_values = values[roots == root]
                rows.append(
                    {
                        "mask": masks[root],
                        "bucket": buckets[root],
                        "lowest": values[root],
                        "ones": np.bitwise_and.reduce(tree_values),
                        "zeros": ~np.bitwise_or.reduce(tree_values),
                        "values": tree_values,
                        "parents": forest.parents[roots == root] - root,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _EDGE_OR_TREE_SCHEMA)

    def _search_sisters(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_pair in zip(*batch.columns):
                probes, values, parents = (
                    cell.values.to_numpy() for cell in shard_pair
                )
                roots = np.zeros(len(probes), np.int64)
                edges = Forest(values, parents).links(probes, roots, self.max_distance)
                yield pa.record_batch(list(edges), schema=pa.schema(_EDGE_FIELDS))
