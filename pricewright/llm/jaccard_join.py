"""Exact Jaccard similarity self-join on word shingles, using parity sketches to generate candidates.

1. Deduplicate rows with identical shingle sets, keeping one canonical row per set.
2. Bucket the canonical rows by the value of each sketch segment. By the pigeonhole principle, every
   similar pair shares at least one bucket.
3. Merge overlapping buckets into neighbourhoods to limit how often each text is replicated.
4. Split each neighbourhood into chunks of bounded size. Each task verifies one tile (a pair of chunks) and
   returns one row per text. Pairs are never materialised, even for large clusters of near-duplicates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from pricewright.distributed.components import connected_components
from pricewright.distributed.joins import bloom_anti_join, bloom_semi_join
from pricewright.functions.sql import with_columns, named_columns, over
from pricewright.llm.documents import ROW_KEY, attach_decisions, texts
from pricewright.llm.parity_sketch import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    link_tile,
    sketch_texts,
)
from pricewright.llm.words import map_texts
from pricewright.sources.scratch import shuffles_released, stage, stage_result

# Approximate chunk size limits, in rows and in bytes of text. Whichever is reached first applies.
CHUNK_ROWS = 512
CHUNK_TEXT_BYTES = 2 << 20


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns a staged table with the row key, ``n_shingles``, ``component_id``, ``is_representative`` and ``n_links``.

    Text is tokenised on ASCII whitespace, and only A-Z are lowercased. ``component_id`` is the smallest id in
    the component, and one row with that id is its representative. ``n_links`` is the number of other rows
    directly linked to a row. If ``count_links`` is false, that column is omitted and texts that all link to
    one central text are not compared with each other, so a dense cluster takes linear time.

    Null and empty texts have no links. Long texts are not truncated. The similarity threshold is inclusive.
    Each row is treated as a separate document, so duplicate rows link to each other. Null ids sort last.
    Empty input produces empty output.
    """

    def build_components() -> DataFrame:
        nodes, canonical_signatures = _sketch_documents(docs, similarity)
        members = _assign_neighbourhoods(_assign_buckets(canonical_signatures), nodes)
        verifier = _TileVerifier(
            _stage_member_texts(docs, members), similarity, chunk_rows
        )
        links = (
            verifier.all_links(members)
            if count_links
            else verifier.spanning_links(members)
        )
        result = _assign_components(nodes, links)
        return result if count_links else result.drop("n_links")

    with shuffles_released(docs.sparkSession):
        return stage_result(docs.sparkSession, build_components, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative row of each ``jaccard_join`` component, with all input columns."""
    grouped = jaccard_join(docs, similarity, count_links=False).groupBy(*ROW_KEY)
    counts = grouped.agg(
        *named_columns(rows="count(*)", staying="count_if(is_representative)")
    )
    annotated = attach_decisions(
        docs, stage(counts.where("staying < rows"), "duplicates")
    )
    deduplicated = annotated.where("staying > 0").dropDuplicates(list(ROW_KEY))
    return (
        annotated.where("staying IS NULL")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Sketch each document and deduplicate identical shingle sets.

    Returns two tables: every row as a ``node`` with its canonical node (``original``) and number of
    ``copies``, and the signatures of the canonical nodes.
    """
    sized_texts = with_columns(texts(docs), text_bytes="octet_length(text)")
    sketched = map_texts(
        sized_texts, lambda batch: sketch_texts(batch, similarity), SKETCH_SCHEMA
    )
    sketches = stage(
        sketched.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy("high", "low")
        .agg(*named_columns(original="min(node)", copies="count(*)"))
    )
    nodes = sketches.drop("bands").join(
        stage(sets.where("copies > 1"), "sets"), ["high", "low"], "left"
    )
    nodes = stage(
        with_columns(
            nodes, original="coalesce(original, node)", copies="coalesce(copies, 1)"
        ).drop("high", "low")
    )

    signatures = sketches.select("node", "bands")
    duplicates = nodes.where("node != original").select("node")
    false_positives = bloom_semi_join(signatures, duplicates, ["node"]).join(
        duplicates, "node", "left_anti"
    )
    return nodes, bloom_anti_join(signatures, duplicates, ["node"]).union(
        false_positives
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``signature``, skipping the node's ``spare`` largest buckets per band."""
    bands = signatures.selectExpr("node", "posexplode(bands) AS (band, signed)")
    postings = bands.selectExpr(
        "node", "band", "signed.spare", "explode(signed.signatures) AS signature"
    )
    shared_buckets = stage(
        postings.groupBy("signature")
        .agg(*named_columns(crowd="count(*)"))
        .where("crowd > 1"),
        "shared",
    )
    shared_postings = bloom_semi_join(postings, shared_buckets, ["signature"]).join(
        shared_buckets, "signature"
    )
    ranked = with_columns(
        shared_postings,
        place=f"row_number() {over(['node', 'band'], 'crowd DESC', 'signature')}",
    )
    return stage(ranked.where("place > spare").select("signature", "node"), "buckets")


def _assign_neighbourhoods(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and neighbourhood, where each neighbourhood is keyed by its ``pivot``.

    Each bucket maps to its minimum node, and then to the minimum node that shares a bucket with that one.
    A pair of nodes can still occur in several neighbourhoods; their ``earlier`` pivots identify the first.
    """
    min_nodes = (
        buckets.groupBy("signature")
        .agg(*named_columns(lowest="min(node)", nodes="count(*)"))
        .where("nodes > 1")
    )
    edges = stage(
        buckets.join(stage(min_nodes, "lowest"), "signature")
        .select("node", "lowest")
        .distinct(),
        "steps",
    )
    pivots = stage(
        edges.groupBy("node")
        .agg(*named_columns(pivot="min(lowest)"))
        .toDF("lowest", "pivot"),
        "pivots",
    )
    node_pivots = (
        edges.join(pivots, "lowest")
        .groupBy("node")
        .agg(*named_columns(pivots="sort_array(collect_set(pivot))"))
    )
    members = node_pivots.join(nodes, "node").selectExpr(
        "*", "posexplode(pivots) AS (place, pivot)"
    )
    earlier_expr = "slice(pivots, 1, place) AS earlier"
    return stage(
        members.selectExpr(
            "pivot", "node", earlier_expr, "copies", "text_bytes", *ROW_KEY
        ),
        "members",
    )


def _stage_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    annotated = attach_decisions(
        docs.select("doc_id", "text"),
        members.where("size(earlier) = 0").select(*ROW_KEY, "node"),
    )
    member_texts = annotated.where("node IS NOT NULL").selectExpr(
        "node", "make_valid_utf8(document.text) AS text"
    )
    return stage(member_texts.distinct(), "texts")


class _TileVerifier:
    """Verifies the candidate pairs in each neighbourhood, tile by tile.

    Results have one row per tile and linked ``node``, with a connected ``root`` and the node's number of ``links``.
    """

    def __init__(
        self, member_texts: DataFrame, similarity: SimilarityConfig, chunk_rows: int
    ) -> None:
        self._texts = member_texts
        self._similarity = similarity
        self._load = f"least(greatest(text_bytes, {CHUNK_TEXT_BYTES // chunk_rows}), {CHUNK_TEXT_BYTES})"

    def all_links(self, members: DataFrame) -> DataFrame:
        """Verify all candidate pairs so that every link is counted."""
        return self._verify_open_chunks(with_columns(members, settled="false"))

    def spanning_links(self, members: DataFrame) -> DataFrame:
        """Find enough links to determine the connected components.

        Members of a large neighbourhood are first compared with its minimum node. Those that match are
        marked ``settled`` and are not compared with each other.
        """
        multi_chunk = self._chunks(with_columns(members, settled="false")).where(
            "open_chunks > 1"
        )
        multi_chunk = with_columns(
            multi_chunk,
            second="explode(if(node = centre, sequence(0, open_chunks - 1), array(chunk)))",
        )
        centre_links = self._verify(
            with_columns(multi_chunk, first="-1", chunk="if(node = centre, -1, chunk)")
        )
        settled = centre_links.selectExpr("pivot", "node", "true AS settled").distinct()
        members = members.join(settled, ["pivot", "node"], "left").fillna(
            {"settled": False}
        )
        return centre_links.union(self._verify_open_chunks(stage(members, "members")))

    def _verify_open_chunks(self, members: DataFrame) -> DataFrame:
        """Compare each open (not ``settled``) chunk with itself and every other chunk in its neighbourhood."""
        chunked = self._chunks(members).where("open_chunks > 0")
        chunk_pairs = with_columns(
            chunked,
            other="explode(sequence(0, open_chunks + if(settled, 0, settled_chunks) - 1))",
        )
        return self._verify(
            with_columns(
                chunk_pairs,
                first="least(chunk, other)",
                second="greatest(chunk, other)",
            )
        )

    def _chunks(self, members: DataFrame) -> DataFrame:
        """Hash-partition members into chunks, numbering the open chunks before the settled ones."""
        aggregations = named_columns(
            centre="min(node)",
            open_chunks=f"ceil(sum(if(settled, 0, {self._load})) / {CHUNK_TEXT_BYTES})",
            settled_chunks=f"ceil(sum(if(settled, {self._load}, 0)) / {CHUNK_TEXT_BYTES})",
        )
        with_counts = members.join(
            stage(members.groupBy("pivot").agg(*aggregations), "chunks"), "pivot"
        )
        settled_chunk_expr = "open_chunks + pmod(xxhash64(node), settled_chunks)"
        return with_columns(
            with_counts,
            chunk=f"if(settled, {settled_chunk_expr}, pmod(xxhash64(node), open_chunks))",
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            roots, link_counts = link_tile(tile, similarity)
            result = pa.table(
                {
                    "pivot": tile["pivot"],
                    "node": tile["node"],
                    "root": roots,
                    "links": link_counts,
                }
            )
            return result.filter(link_counts > 0)

        # Force a shuffle hash join: near-duplicates compress so well that their files look small enough to broadcast.
        assignments = tiles.select(
            "pivot", "first", "second", "chunk", "node", "copies", "earlier"
        ).hint("shuffle_hash")
        grouped = self._texts.join(assignments, "node").groupBy(
            "pivot", "first", "second"
        )
        return stage(
            grouped.applyInArrow(
                verify_tile, "pivot long, node long, root long, links long"
            ),
            "links",
        )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edges = stage(
        links.where("node != root").select("node", "root").distinct(), "edges"
    )
    degrees = links.groupBy("node").agg(*named_columns(links="sum(links)"))
    components = degrees.join(
        connected_components(edges, "node", "root"), "node"
    ).withColumnRenamed("node", "original")
    nodes = nodes.join(stage(components, "linked"), "original", "left")
    nodes = stage(
        with_columns(
            nodes,
            component="coalesce(component, original)",
            n_links="copies - 1 + coalesce(links, 0)",
        )
    )

    first_row = named_columns(
        first="min(struct(doc_id IS NULL, doc_id, text_hash, node))"
    )
    representatives = stage(
        nodes.where("n_links > 0").groupBy("component").agg(*first_row),
        "representatives",
    )
    return nodes.join(representatives, "component", "left").selectExpr(
        *ROW_KEY,
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.node = node, true) AS is_representative",
        "n_links",
    )
