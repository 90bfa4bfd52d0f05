"""Exact Jaccard similarity join on word shingles, and near-duplicate removal.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Prefix filtering indexes each set by enough of its rarest shingles that similar sets share
   several. Sets that share too few keys with any other, which is most of a corpus, are pruned.
3. Sets with the same key and size band form a block. Blocks with the same first set, their
   *anchor*, are merged, so a set is shuffled once per candidate group rather than once per key.
4. Each anchor's sets are partitioned into tiles of bounded size. Within a tile, bitmap signatures
   give an upper bound on each overlap, and the remaining pairs are intersected exactly.
5. The spanning trees returned by the tiles are merged into connected components.

Large groups of near duplicates avoid an all-pairs comparison. Their slices are first paired along
a binary tree, which costs one tile per slice and connects most sets. After that, only the sets
outside the anchor's largest component need to be compared with the rest.

No step can miss a link between components. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    per_text,
    share,
)
from hazeline.llm.components import connected_components
from hazeline.llm.rows import (
    content_key,
    select_id_and_text,
    semi_join_on_content,
    anti_join_on_content,
)
from hazeline.llm.shingles import (
    JaccardThreshold,
    compute_fingerprints,
    build_frequency_sketch,
    build_shingle_sets,
)
from hazeline.llm.tiles import LINK_FIELDS, TILE_COLS, link_tile
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# Approximate maximum number of sets and shingles per slice. A tile joins two slices.
SLICE_SETS, SLICE_SHINGLES = 256, 500_000

_SET_COLS = ("set_id", "content", "fingerprint", "copies", "n_shingles")


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``. The component
    id is the smallest id in the row's connected component, including its own. ``count_links`` adds
    ``n_links``, the number of other rows it links to. This requires comparing every pair of
    distinct near duplicates, so the cost of each group becomes quadratic in its size.

    Text that is null or has no words yields no shingles or links. Duplicate rows link to each
    other. Rows with null ids link normally; a component of only such rows has a null id. The
    threshold is inclusive. ``slice_sets`` controls task size and never affects the result.
    """
    rows = _JaccardSelfJoin.of(
        docs, width, similarity, slice_sets, count_links
    ).linked_rows()
    component_id = F.col("first.doc_id").alias("component_id")
    joined = rows.select("content.doc_id", "n_shingles", component_id, "n_links")
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`jaccard_join` component.

    Rows with no words have no links and are always kept. All columns are preserved.
    """
    rows = _JaccardSelfJoin.of(
        docs, width, similarity, SLICE_SETS, count_links=False
    ).linked_rows()
    linked = materialize(rows.filter("n_links > 0"))
    is_canonical = F.col("content") == F.col("first")
    duplicate_keys = (
        linked.filter(is_canonical).groupBy("content").count().filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.select("content"))
    unique_docs = anti_join_on_content(
        docs, linked.filter(~is_canonical).select("content").union(duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_on_content(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


@dataclass(frozen=True)
class _JaccardSelfJoin:
    """A Jaccard similarity self-join of ``docs``."""

    docs: DataFrame
    width: int
    threshold: JaccardThreshold
    slice_sets: int
    count_links: bool

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int,
        similarity: float,
        slice_sets: int,
        count_links: bool,
    ) -> _JaccardSelfJoin:
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10**6))
        return cls(select_id_and_text(docs), width, threshold, slice_sets, count_links)

    def linked_rows(self) -> DataFrame:
        """Return ``content``, ``n_shingles``, ``n_links`` and ``first`` for each row.

        ``first`` is the content key of the component's canonical row. Unless ``count_links`` is
        set, ``n_links`` includes only the links used to find the components.
        """
        rows = _annotate_duplicates(
            _sketch_documents(self.docs, self.width, self.threshold)
        )
        candidates = _find_candidates(rows.filter("row_id = set_id AND n_shingles > 0"))
        members = _assign_anchors(candidates, self.threshold)
        links, roots = self._links_and_roots(members)
        linked_sets = materialize(
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node", "left")
            .join(members.select(F.col("set_id").alias("node"), "content"), "node")
            .withColumn("root", F.coalesce("root", "node"))
        )
        canonical_content = _min_by_doc_id("node")["content"].alias("head")
        canonical_rows = materialize(linked_sets.groupBy("root").agg(canonical_content))
        set_summary = linked_sets.join(canonical_rows, "root").selectExpr(
            "node AS set_id", "n_links", "head"
        )
        return rows.join(
            broadcast_if_small(materialize(set_summary)), "set_id", "left"
        ).select(
            "content",
            "n_shingles",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("head", "first_copy").alias("first"),
        )

    def _links_and_roots(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        anchor_sets = members.select(
            "*", F.posexplode("anchors").alias("place", "anchor")
        ).select(
            *_SET_COLS,
            "anchor",
            F.slice("anchors", 1, F.col("place")).alias("earlier_anchors"),
        )
        slice_counts = anchor_sets.groupBy("anchor").agg(
            self._slices_for(F.lit(True)).alias("slices")
        )
        anchor_sets = anchor_sets.join(
            broadcast_if_small(slice_counts := materialize(slice_counts)), "anchor"
        )

        slice_id = F.col("slice")
        n_slices = F.col("slices")
        tree_neighbours = F.array_distinct(
            F.array(F.floor(slice_id / 2), 2 * slice_id, 2 * slice_id + 1)
        )
        paired_slices = (
            _below(n_slices)
            if self.count_links
            else F.filter(tree_neighbours, lambda x: x < n_slices)
        )
        sliced = anchor_sets.withColumns(
            {"slice": _assign_slice(n_slices), "root": F.col("set_id")}
        )
        links = self._links(sliced, paired_slices)
        roots = connected_components(links.filter("parent < node"))
        if self.count_links or slice_counts.filter(n_slices > 1).isEmpty():
            return links, roots

        with_roots = anchor_sets.filter(n_slices > 1).join(
            roots.toDF("set_id", "root"), "set_id", "left"
        )
        extra_links = self._links_beyond_cores(
            with_roots.withColumn("root", F.coalesce("root", "set_id"))
        )
        if extra_links is None:
            return links, roots
        edges = (
            extra_links.filter("parent < node").select("node", "parent").union(roots)
        )
        return links.union(extra_links), connected_components(edges)

    def _links_beyond_cores(self, with_roots: DataFrame) -> DataFrame | None:
        """Return links, if any, for sets outside their anchor's core (its most common ``root``)."""
        with_roots = materialize(with_roots)
        is_non_core = F.col("root") != F.col("core")
        root_counts = with_roots.groupBy("anchor", "root").count().groupBy("anchor")
        cores = materialize(
            root_counts.agg(F.max(F.struct("count", "root"))["root"].alias("core"))
        )
        slice_counts = materialize(
            with_roots.join(broadcast_if_small(cores), "anchor")
            .groupBy("anchor", "core")
            .agg(
                self._slices_for(is_non_core).alias("outer"),
                self._slices_for(~is_non_core).alias("inner"),
            )
            .filter("outer > 0")
        )
        if slice_counts.isEmpty():
            return None
        n_outer, n_inner = F.col("outer"), F.col("inner")
        slice_id = F.when(is_non_core, _assign_slice(n_outer)).otherwise(
            n_outer + _assign_slice(n_inner)
        )
        sliced = with_roots.join(broadcast_if_small(slice_counts), "anchor").withColumn(
            "slice", slice_id
        )
        links = self._links(
            sliced, _below(F.when(is_non_core, n_outer + n_inner).otherwise(n_outer))
        )
        return None if links.isEmpty() else links

    def _slices_for(self, counts: Column) -> Column:
        """Build an aggregate for the slice count needed by sets matching predicate ``counts``."""
        n_shingles = F.sum(F.when(counts, F.col("n_shingles")))
        return F.ceil(
            F.greatest(
                F.count_if(counts) / self.slice_sets, n_shingles / SLICE_SHINGLES
            )
        )

    def _links(self, sliced: DataFrame, paired_slices: Column) -> DataFrame:
        """Find links by shuffling each set to tiles pairing its slice with ``paired_slices``."""
        width = self.width
        threshold = self.threshold
        count_links = self.count_links

        def pack_shingles(texts: pa.Array) -> dict:
            sets = build_shingle_sets(texts, width)
            offsets = lengths_to_offsets([shingles.nbytes for shingles in sets])
            packed = to_binary_array(np.concatenate(sets), offsets)
            return {"fingerprint": compute_fingerprints(sets), "shingles": packed}

        packed = per_text(
            "text", "fingerprint binary, shingles binary", lambda: pack_shingles
        )
        sets = semi_join_on_content(self.docs, sliced).select(packed.alias("set"))
        shingles = sets.select(F.inline(F.array("set"))).dropDuplicates(["fingerprint"])
        return materialize(
            sliced.join(shingles, "fingerprint")
            .withColumn("other", F.explode(paired_slices))
            .select(
                "anchor",
                F.least("slice", "other").alias("low"),
                F.greatest("slice", "other").alias("high"),
                *TILE_COLS,
            )
            .groupBy("anchor", "low", "high")
            .applyInArrow(
                lambda tile: link_tile(tile, threshold, count_links), LINK_FIELDS
            )
        )


def _assign_slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_slices)


def _below(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _min_by_doc_id(extra_col: str) -> Column:
    """Aggregate to the ``content`` and ``extra_col`` of the row with the lowest id, nulls last."""
    return F.min(F.struct(F.isnull("content.doc_id"), "content", extra_col))


def _sketch_documents(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute the per-row shingle set metadata needed before any pairwise comparison."""
    sketch = share(docs.sparkSession, build_frequency_sketch(docs, width))

    def sketch_batch(texts: pa.Array) -> dict:
        sets = build_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        prefixes = threshold.prefixes(sets, sketch.value)
        offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
        return {
            "n_shingles": sizes,
            "fingerprint": compute_fingerprints(sets),
            "band": threshold.band(sizes),
            "least_keys": threshold.least_common_keys(sizes),
            "keys": to_list_array(np.concatenate(prefixes).view(np.int64), offsets),
        }

    schema = "n_shingles long, fingerprint binary, band long, least_keys long, keys array<long>"
    sketched = docs.select(
        content_key().alias("content"),
        per_text("text", schema, lambda: sketch_batch).alias("set"),
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize(sketched.select(row_id, "content", "set.*"))


def _annotate_duplicates(rows: DataFrame) -> DataFrame:
    """Add the number of rows sharing each shingle set, and the first one's row id and content."""
    duplicate_sets = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(_min_by_doc_id("row_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return rows.join(broadcast_if_small(duplicate_sets), "fingerprint", "left").select(
        *rows.columns,
        F.coalesce("first.row_id", "row_id").alias("set_id"),
        F.coalesce("first.content", "content").alias("first_copy"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return the sets that may have a link, each with its blocking ``keys``.

    Linked sets share at least ``least_keys`` keys, so a set can drop its ``least_keys - 1`` most
    frequent ones without losing the rarest key it shares with any match. Shingles before its first
    shared key cannot occur in a match, which gives the overlap upper bound ``most_shared``.
    """
    postings = sets.select("set_id", F.posexplode("keys").alias("place", "key"))
    shared_keys = materialize(postings.groupBy("key").count().filter("count > 1"))
    keys_by_rarity = (
        postings.join(shared_keys, "key")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
                "shared"
            ),
            F.min("place").alias("unshared"),
        )
    )
    n_keys = (F.size("shared") - F.col("least_keys") + 1).cast("int")
    max_overlap = (F.col("n_shingles") - F.col("unshared")).alias("most_shared")
    return materialize(
        sets.join(keys_by_rarity, "set_id")
        .filter(n_keys > 0)
        .select(
            *_SET_COLS, "band", max_overlap, F.slice("shared", 1, n_keys).alias("keys")
        )
    )


def _assign_anchors(candidates: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the candidates that share a block, with the ``anchors`` of their blocks.

    Each set is indexed in its own size band and the one below. A block's anchor is the lowest id
    among the sets whose own band it is. A set is excluded from a block if it has too many unshared
    shingles to match even the smallest set there. This prunes, for example, pages that share a
    long template but are not near duplicates.
    """
    bands = F.posexplode(F.array("band", F.col("band") - 1)).alias("away", "band")
    postings = candidates.select("set_id", "n_shingles", "most_shared", "keys", bands)
    postings = postings.withColumn("key", F.explode("keys"))
    blocks = materialize(
        postings.groupBy("key", "band")
        .agg(
            F.min(F.when(F.col("away") == 0, F.col("set_id"))).alias("anchor"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1 AND anchor IS NOT NULL")
    )
    anchors = (
        postings.join(blocks, ["key", "band"])
        .filter(
            threshold.is_reached(
                F.col("most_shared"), F.col("n_shingles") + F.col("smallest")
            )
        )
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )
    return materialize(candidates.select(*_SET_COLS).join(anchors, "set_id"))
