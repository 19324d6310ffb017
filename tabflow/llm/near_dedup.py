"""Cluster near-duplicate documents using LSH over min-max hash signatures, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. Documents that match in a band share a bucket. Buckets
with the same minimum id (the leader) are merged into a neighbourhood, so each document is shuffled once per
neighbourhood rather than once per band.

Candidate pairs are never materialized. Each task processes a tile (a bounded batch of texts from one neighbourhood),
computes all pairwise similarities and emits only the edges needed to connect the matches. Most neighbourhoods fit in
one tile. Larger ones are split, with the leader replicated to every tile, which connects a large cluster of near
duplicates in linear time. Members still outside the neighbourhood's largest component (outsiders) are then compared
with the whole neighbourhood in a second pass, so no candidates are dropped regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabflow.llm import arrays
from tabflow.llm.components import connected_components, replace_with_root
from tabflow.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    deduplicate_by_key,
    materialize,
    filter_by_findings,
    with_findings,
)
from tabflow.llm.shingles import ShingleSets, band_keys, bands_needed

# Tile size multiplier for the outsider pass, which replicates each text to many tiles. Larger tiles reduce replication.
_WIDE_TILE_FACTOR = 4


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Clusters documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Each LSH band has ``band_rows`` values. The number of bands is chosen to keep the false negative rate at the
    threshold below ``miss_rate``; it is far lower for more similar pairs. There are no false positives. A tile holds
    about ``tile_documents`` texts or ``tile_shingles`` shingles; these settings only affect partitioning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0
    tile_documents: int = 128
    tile_shingles: int = 2**18

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold lies in (0, 1] and a shingle has at least one word"
            )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id).

        All rows are returned. Existing output columns are overwritten and all others are preserved. Text that is null
        or has no words has no shingles and matches nothing. Text shorter than a shingle forms a single shingle, and
        long text is never truncated. Rows with a null id match nothing, have a null component and are kept.
        Duplicate rows get the same result. Different texts with the same id are compared independently. Empty input
        returns an empty DataFrame.
        """

        def build_label_columns(finding: Column) -> dict[str, Column]:
            component_id = coalesce(finding.component_id, col("doc_id"))
            return {
                "n_shingles": finding.n_shingles,
                "component_id": component_id,
                "kept": _is_representative(finding.component_id),
            }

        return with_findings(docs, self._findings(docs), build_label_columns)

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``label`` marks as ``kept``, deduplicated by id and text, with the input columns.

        Only the keys of dropped or duplicated rows are joined back, and only duplicated rows are grouped. Other texts
        are shuffled only for the joins, or not at all if the key tables are small enough for Spark to broadcast.
        """
        findings = self._findings(docs)
        is_representative = _is_representative(col("component_id"))
        has_duplicates = col("n_rows") > 1
        excluded_keys = materialize(
            findings.filter(~is_representative | has_duplicates).select(DOCUMENT_KEY)
        )
        keys_to_dedup = materialize(
            findings.filter(is_representative & has_duplicates).select(DOCUMENT_KEY)
        )
        unique_docs = filter_by_findings(docs, excluded_keys, isnull)
        return unique_docs.union(
            deduplicate_by_key(
                filter_by_findings(docs, keys_to_dedup, isnotnull),
                "doc_id",
                xxhash64("text"),
            )
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and the row count ``n_rows`` for each ``DOCUMENT_KEY``."""
        schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, bands array<long>"
        sketches = materialize(
            select_keyed_texts(docs).mapInArrow(self._sketch, schema)
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        representative = F.min(struct("doc_id", "n_shingles", "bands")).alias("first")
        unique_sketches = materialize(
            sketches.filter(is_eligible)
            .groupBy("set_digest")
            .agg(representative)
            .select("set_digest", "first.*")
        )

        roots = self._components(unique_sketches, select_keyed_texts(docs))
        digest_components = replace_with_root(
            unique_sketches.select("set_digest", col("doc_id").alias("component_id")),
            "component_id",
            roots,
        )
        component_id = when(is_eligible, col("component_id")).alias("component_id")
        labelled = sketches.join(digest_components, "set_digest", "left").select(
            *DOCUMENT_KEY, "n_shingles", component_id
        )
        return materialize(
            labelled.groupBy(labelled.columns).agg(count("*").alias("n_rows"))
        )

    def _components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        members = self._neighbourhoods(sketches)
        texts = materialize(
            deduplicate_by_key(
                texts.join(members, "doc_id", "left_semi"), *DOCUMENT_KEY
            ).drop("text_hash")
        )
        tile_counts = materialize(
            members.groupBy("leader").agg(ceil(F.sum("load")).alias("tiles"))
        )
        roots = connected_components(
            self._confirmed(_leader_tiles(members.join(tile_counts, "leader")), texts)
        )

        multi_tile_members = members.join(
            tile_counts.filter("tiles > 1"), "leader", "left_semi"
        )
        multi_tile_members = materialize(
            replace_with_root(
                multi_tile_members.withColumn("component", col("doc_id")),
                "component",
                roots,
            )
        )
        unresolved = materialize(_unresolved_neighbourhoods(multi_tile_members))
        if unresolved.isEmpty():
            return roots
        return connected_components(
            self._confirmed(
                _outsider_tiles(multi_tile_members.join(unresolved, "leader")), texts
            ),
            roots,
        )

    def _neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Return each ``leader``'s bucket members, including itself, with each one's ``load`` as a fraction of a tile."""
        doc_buckets = sketches.select(
            "doc_id", "n_shingles", explode("bands").alias("bucket")
        )
        buckets = doc_buckets.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        members = doc_buckets.join(
            materialize(buckets.filter("size > 1")), "bucket"
        ).groupBy("leader", "doc_id")
        load = greatest(
            F.max("n_shingles") / self.tile_shingles, lit(1 / self.tile_documents)
        )
        return materialize(members.agg(least(load, lit(0.5)).alias("load")))

    def _confirmed(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the verified near-duplicate edges within each tile."""
        # One task generates all of a leader's tiles. Repartition first to spread the join on its text across tasks.
        texts_by_tile = (
            tiles.repartition("leader", "tile")
            .join(texts, "doc_id")
            .groupBy("leader", "tile")
        )
        return materialize(
            texts_by_tile.applyInArrow(
                lambda tile: self._link(tile), "node long, other long"
            )
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_bands = bands_needed(self.threshold, self.band_rows, self.miss_rate)
        for chunk in arrays.iter_chunks(batches):
            shingle_sets = ShingleSets(chunk["text"], self.shingle_words)
            keys = band_keys(
                shingle_sets.min_max_signatures(
                    num_bands * self.band_rows // 2, self.seed
                ),
                self.band_rows,
            )
            sketch = {
                "n_shingles": shingle_sets.sizes,
                "set_digest": pa.array(shingle_sets.digests(), pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, num_bands, dtype=np.int32), keys.ravel()
                ),
            }
            yield pa.record_batch({name: chunk[name] for name in DOCUMENT_KEY} | sketch)

    def _link(self, tile: pa.Table) -> pa.Table:
        """Return edges from each non-root document to the minimum id of its connected component within the tile."""
        tile = tile.sort_by("doc_id")
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), self.shingle_words)
        adjacency = shingle_sets.similar(Fraction(self.threshold).limit_denominator())
        previous_roots = None
        roots = np.arange(tile.num_rows)
        while not np.array_equal(previous_roots, roots):
            previous_roots = roots
            roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        doc_ids = tile["doc_id"].to_numpy()
        return pa.table({"node": doc_ids, "other": doc_ids[roots]}).filter(
            doc_ids != doc_ids[roots]
        )


def _is_representative(component_id: Column) -> Column:
    return coalesce(component_id == col("doc_id"), lit(True))


def _assign_blocks(num_blocks_col: str, replicate: Column) -> Column:
    """Assign each document to one block by hash, or to every block where ``replicate`` is true."""
    hashed_block = array(
        pmod(xxhash64("doc_id", lit(num_blocks_col)), col(num_blocks_col))
    )
    return explode(
        when(replicate, sequence(lit(0), col(num_blocks_col) - 1)).otherwise(
            hashed_block
        )
    )


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood and replicate the leader to all of them."""
    return members.select(
        "leader",
        "doc_id",
        _assign_blocks("tiles", col("doc_id") == col("leader")).alias("tile"),
    )


def _unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return multi-component neighbourhoods with their ``largest`` component and member and outsider block counts."""
    components = members.groupBy("leader", "component").agg(
        (F.sum("load") / _WIDE_TILE_FACTOR).alias("load")
    )
    summary = components.groupBy("leader").agg(
        count("*").alias("components"),
        F.max(struct("load", "component")).component.alias("largest"),
        ceil(F.sum("load")).alias("member_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outsider_blocks"),
    )
    return summary.filter("components > 1")


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each (member block, outsider block) pair."""

    def assign_tiles(df: DataFrame, as_outsider: bool) -> DataFrame:
        df = df.withColumn(
            "member_block", _assign_blocks("member_blocks", lit(as_outsider))
        )
        df = df.withColumn(
            "outsider_block", _assign_blocks("outsider_blocks", lit(not as_outsider))
        )
        tile_id = col("member_block") * col("outsider_blocks") + col("outsider_block")
        return df.select("leader", "doc_id", tile_id.alias("tile"))

    return assign_tiles(members, False).unionByName(
        assign_tiles(members.filter("component != largest"), True)
    )
