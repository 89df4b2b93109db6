"""Select the partner to diff each page against, from all pages on the same host.

A partner is eligible if it shares a line with the page, but at most half of its text. The first candidates are
the nearest pages on either side in URL order that share any line, at any distance. If neither is eligible,
the whole host is searched. Only line hashes and sizes are shuffled, never the text.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from keepsight.core.runtime import estimate_heavy_task_count, materialize
from keepsight.core.skew import lookup_join

# Hosts are searched in pairs of blocks of about this many pages. This bounds task size without affecting results.
_BLOCK_PAGES = 4096

_CANDIDATE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("host", "family", "place", "whole", "partner", "shared")
    }
)


def find_partners(outlines: DataFrame) -> DataFrame:
    """Return the position (`place`) of each page that has a partner, and the position of that `partner`.

    `outlines` must be deduplicated. It holds each page's numeric `host`, its `address`, its `place` in URL order,
    its `range` partition, the hashes of its distinct `lines`, and their text `sizes`.

    A page gets an eligible partner whenever its host has one. The fallback is the page sharing the least of its
    text, but never one sharing all of it. Ties go to the longest common address prefix, then the preceding side.
    """
    totals_df = outlines.select("place", "host", _total(col("sizes")).alias("whole"))
    neighbors_df = materialize(_with_nearest_pages(outlines).join(totals_df, "place"))
    unmatched_df = neighbors_df.filter(
        ~exists("nearest", lambda candidate: 2 * candidate["shared"] <= col("whole"))
    )
    candidates_df = neighbors_df.select(
        "place", "whole", inline("nearest")
    ).unionByName(_search_hosts(unmatched_df, neighbors_df))

    @arrow_udf("int")
    def common_prefix_length(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([len(commonprefix(pair)) for pair in pairs], pa.int32())

    addresses_df = outlines.select("place", "address")
    joined_df = candidates_df.join(addresses_df, "place").join(
        addresses_df.toDF("partner", "partner_address"), "partner"
    )
    scored_df = joined_df.filter("shared < whole").withColumn(
        "common", common_prefix_length("address", "partner_address")
    )
    rank = struct(
        _partner_penalty(),
        -col("common"),
        _is_partner_after_page(),
        _partner_distance(),
    )
    return scored_df.groupBy("place").agg(min_by("partner", rank).alias("partner"))


def _total(sizes: Column) -> Column:
    return aggregate(sizes, lit(0).cast("long"), lambda total, size: total + size)


def _partner_penalty() -> Column:
    """Return the penalty for sharing more than half of the page's text. It is zero for eligible partners."""
    return greatest(2 * col("shared") - col("whole"), lit(0))


def _is_partner_after_page() -> Column:
    return col("partner") > col("place")


def _partner_distance() -> Column:
    """Return the distance to the partner. Positions have gaps, so only same-side distances are comparable."""
    return F.abs(col("partner") - col("place"))


def _with_nearest_pages(outlines: DataFrame) -> DataFrame:
    """Return each page's `lines` that recur on its host, their `sizes`, and the `nearest` overlapping page per side."""
    lines_df = outlines.select(
        "host", "range", "place", inline(arrays_zip("lines", "sizes"))
    )
    lines_df = lines_df.select(
        xxhash64("host", "lines").alias("line"),
        "range",
        "place",
        col("sizes").alias("size"),
    )
    # Avoid skew from lines found on every page: link within each range, so only boundary rows go to a single task.
    range_window, line_window = (
        Window.partitionBy(*keys).orderBy("place")
        for keys in (("line", "range"), ("line",))
    )
    neighbor_exprs = {"before": lag("place"), "after": lead("place")}
    lines_df = lines_df.withColumns(
        {side: expr.over(range_window) for side, expr in neighbor_exprs.items()}
    )
    is_boundary = col("before").isNull() | col("after").isNull()
    boundary_df = lines_df.filter(is_boundary).withColumns(
        {
            side: coalesce(side, expr.over(line_window))
            for side, expr in neighbor_exprs.items()
        }
    )
    recurring_df = (
        lines_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .dropna("all", subset=list(neighbor_exprs))
    )

    pages_df = recurring_df.groupBy("place").agg(
        sort_array(collect_list(struct("line", "size", *neighbor_exprs))).alias(
            "links"
        ),
        F.max("before").alias("before"),
        F.min("after").alias("after"),
    )

    def build_candidate(side: str) -> Column:
        # No closer page shares any line, so every line shared with the nearest page links to it.
        shared_links = F.filter("links", lambda link: link[side] == col(side))
        return struct(
            col(side).alias("partner"), _total(shared_links["size"]).alias("shared")
        )

    nearest = F.filter(
        array(*map(build_candidate, neighbor_exprs)),
        lambda candidate: candidate["partner"].isNotNull(),
    )
    return pages_df.select("place", "links.line", "links.size", nearest).toDF(
        "place", "lines", "sizes", "nearest"
    )


def _search_hosts(unmatched_pages: DataFrame, linked_pages: DataFrame) -> DataFrame:
    """Search the whole host for the best partner on either side of each unmatched page.

    Near duplicates that differ only in unique lines have the same overlap with every other page. They are
    grouped into a `family`, whose first page represents the group as both query and candidate.
    """
    members_df = unmatched_pages.withColumn("family", xxhash64("lines", "sizes"))
    representative_aggs = [F.min("place").alias("place"), first("lines").alias("lines")]
    size_aggs = [first("sizes").alias("sizes"), F.min("whole").alias("whole")]
    queries_df = materialize(
        members_df.groupBy("host", "family").agg(*representative_aggs, *size_aggs)
    )
    block_counts_df = materialize(_count_blocks_per_host(queries_df, "rows"))
    host_pages_df = lookup_join(linked_pages, block_counts_df, "host", how="semi")
    candidates_df = materialize(
        host_pages_df.groupBy("host", xxhash64("lines").alias("family")).agg(
            *representative_aggs
        )
    )
    grid_sizes_df = materialize(
        block_counts_df.join(_count_blocks_per_host(candidates_df, "columns"), "host")
    )
    tile_keys = ("host", "rows", "columns")
    num_partitions = estimate_heavy_task_count(linked_pages)

    def replicate_blocks(
        pages: DataFrame, block_axis: str, replication_axis: str
    ) -> DataFrame:
        blocked_df = lookup_join(pages, grid_sizes_df, "host").withColumn(
            block_axis, pmod("family", block_axis)
        )
        replicated_df = blocked_df.withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        )
        return replicated_df.toDF(*replicated_df.columns).repartition(
            num_partitions, *tile_keys
        )

    left_df = replicate_blocks(queries_df, "rows", "columns")
    right_df = replicate_blocks(candidates_df, "columns", "rows")
    tiles = left_df.groupBy(*tile_keys).cogroup(right_df.groupBy(*tile_keys))
    matches_df = tiles.applyInArrow(
        _search_block, ", ".join(f"{name} long" for name in _CANDIDATE_SCHEMA.names)
    )
    best_match = min_by(
        struct("partner", "shared"), struct(_partner_penalty(), _partner_distance())
    ).alias("best")
    best_matches_df = materialize(
        matches_df.groupBy("host", "family", _is_partner_after_page())
        .agg(best_match)
        .select("host", "family", "best.*")
    )
    return lookup_join(members_df, best_matches_df, "host", "family").select(
        "place", "whole", "partner", "shared"
    )


def _count_blocks_per_host(pages: DataFrame, name: str) -> DataFrame:
    return pages.groupBy("host").agg(ceil(count("*") / _BLOCK_PAGES).alias(name))


def _search_block(seekers: pa.Table, candidates: pa.Table) -> pa.Table:
    """Compare each query page in `seekers` with all candidates at once, using an inverted index of their lines."""
    candidates = candidates.sort_by("place")
    positions = candidates["place"].to_numpy()
    lines = candidates["lines"].combine_chunks()
    hashes = lines.flatten().to_numpy()
    order = np.argsort(hashes, kind="stable")
    hashes, page_indices = (
        hashes[order],
        pc.list_parent_indices(lines).to_numpy()[order],
    )

    matches = []
    for query in seekers.to_pylist():
        shared_sizes, has_overlap = np.zeros(len(positions), np.int64), np.zeros(
            len(positions), bool
        )
        starts, ends = (
            np.searchsorted(hashes, query["lines"], side) for side in ("left", "right")
        )
        for start, end, size in zip(starts, ends, query["sizes"], strict=True):
            shared_sizes[page_indices[start:end]] += size
            has_overlap[page_indices[start:end]] = True
        # A candidate sharing all the recurring text, such as the query's own group, is no better than the nearest page.
        partial_indices = np.flatnonzero(
            has_overlap & (shared_sizes < sum(query["sizes"]))
        )
        if len(partial_indices):
            penalties = np.maximum(
                2 * shared_sizes[partial_indices] - query["whole"], 0
            )
            best_indices = partial_indices[penalties == penalties.min()]
            split = np.searchsorted(positions[best_indices], query["place"])
            matches += [
                query | {"partner": positions[i], "shared": shared_sizes[i]}
                for i in best_indices[max(split - 1, 0) : split + 1]
            ]
    return pa.Table.from_pylist(matches, _CANDIDATE_SCHEMA)
