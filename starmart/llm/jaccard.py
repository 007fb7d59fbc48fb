"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are sorted by ascending document frequency. Those unique to one document are only
   counted. Those with identical posting lists are merged into one weighted token.
2. Identical shingle sets are deduplicated. Sets with too few shared shingles are pruned.
3. Each remaining set is indexed in one block of bounded size, together with its most likely
   matches. It also probes every block with which it shares a prefix token.
4. Each task builds a block's prefix tree and searches it with a bounded batch of probe sets. It
   returns link counts and a spanning forest, never the individual pairs.

When only the components are needed, sets already known to be connected are not compared again.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.arrays import (
    mark_run_starts,
    hash_ngrams,
    find_in_sorted,
    find_run_bounds,
    mix64,
    sorted_unique,
)
from starmart.llm.frames import (
    deduplicate_by_doc_id,
    map_blocks,
    materialize_result,
    sanitize_text,
)
from starmart.llm.postings import (
    HOT_KEY_THRESHOLD,
    HotKeys,
    KeyExtractor,
    SharedPostings,
    find_hot_keys,
    reduce_shared_postings,
)
from starmart.llm.prefix_tree import OrderedSet, PrefixTree
from starmart.llm.set_blocks import (
    find_candidate_blocks,
    assign_blocks_by_component,
    find_earlier_blocks,
    find_earlier_cross_component_blocks,
    assign_blocks_by_family,
    sample_hubs,
    plan_block_probes,
)
from starmart.llm.words import TokenizedTexts
from starmart.operators.components import connected_components
from starmart.scratch import materialize, materialize_with_metrics

BLOCK_TOKENS = 400_000
# Fixed cost added to each set's token count, which bounds the number of sets in a block.
TOKENS_PER_SET = 100
# Up to this many blocks in a family, comparing them all costs less than a second search.
LARGE_FAMILY_BLOCKS = 8

_PROFILE_SCHEMA = """doc_id long, n_shingles long, digest binary,
    hot array<struct<holders: long, token: long, weight: long>>"""
_TOKENS_SCHEMA = "set_id long, holders long, token long, weight long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
    hot_documents: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    yields one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component. Shingles are
    compared by 64-bit hash.

    A text that is null or has no words has no shingles and no links. Rows are deduplicated by id,
    keeping the greatest text; rows with a null id are ignored. Empty input gives an empty result.
    ``block_tokens`` and ``hot_documents`` only affect how the work is distributed.
    """
    find_links = partial(_find_all_links, block_tokens=block_tokens)
    run_join = partial(
        _run_similarity_join,
        deduplicate_by_doc_id(docs),
        shingle_words,
        threshold,
        hot_documents,
        find_links,
    )
    return materialize_result(docs.sparkSession, run_join)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
    hot_documents: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each ``jaccard_join`` component.

    Documents without words and rows with a null id never count as duplicates, so all are kept.
    Links are not counted, so runtime is linear in the size of a large family of mutual
    near-duplicates.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    find_links = partial(_find_spanning_links, block_tokens=block_tokens)

    def find_duplicate_ids() -> DataFrame:
        components = _run_similarity_join(
            unique_docs, shingle_words, threshold, hot_documents, find_links
        )
        return components.filter("doc_id != component_id").select("doc_id")

    duplicate_ids = materialize_result(docs.sparkSession, find_duplicate_ids)
    retained_docs = unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.union(docs.filter(F.col("doc_id").isNull()))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts)
    # Zero padding separates consecutive texts and completes the single shingle of a short text.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * words.owners] = words.hashes(lower=True)
    shingles = hash_ngrams(padded, width)
    starts = words.first[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def _run_similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    hot_documents: int,
    find_links: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    extract_shingles = partial(shingle_sets, width=width)
    hot_keys = find_hot_keys(texts, extract_shingles, hot_documents)
    profiles, metrics = materialize_with_metrics(
        map_blocks(
            texts,
            partial(_profile_documents, extract_shingles, hot_keys),
            _PROFILE_SCHEMA,
        ),
        shingles=F.sum("n_shingles"),
    )
    distinct_sets = materialize(_deduplicate_sets(profiles))
    shared_tokens = reduce_shared_postings(
        texts,
        extract_shingles,
        hot_keys,
        metrics["shingles"] or 0,
        _build_weighted_tokens,
        _TOKENS_SCHEMA,
    )
    sets = materialize(
        _build_ordered_sets(distinct_sets, shared_tokens, min_similarity)
    )
    return _build_document_results(
        profiles, distinct_sets, materialize(find_links(sets, min_similarity))
    )


def _profile_documents(
    shingles: KeyExtractor, hot: HotKeys, block: pa.RecordBatch
) -> list:
    """Compute each document's shingle count, set digest and one token per hot shingle."""
    sets = shingles(block["text"])
    hot_indices = [find_in_sorted(hot.keys, shingle_set)[1] for shingle_set in sets]
    flat_indices = np.concatenate(hot_indices)
    tokens = pa.StructArray.from_arrays(
        [hot.holders[flat_indices], hot.keys[flat_indices], np.ones_like(flat_indices)],
        ["holders", "token", "weight"],
    )
    return [
        block["doc_id"],
        [len(shingle_set) for shingle_set in sets],
        [xxh3_128_digest(shingle_set) for shingle_set in sets],
        pa.ListArray.from_arrays(np.cumsum([0, *map(len, hot_indices)]), tokens),
    ]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its smallest document id and number of ``copies``."""
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("digest", F.col("n_shingles").alias("size"), "hot")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )


def _build_weighted_tokens(postings: SharedPostings) -> list:
    """Hash each shingle's posting list into a token, weighted by its count in each document."""
    doc_freqs = np.diff(postings.bounds)
    posting_hashes = np.add.reduceat(mix64(postings.doc_ids), postings.bounds[:-1])
    tokens = np.repeat(posting_hashes, doc_freqs)
    order = np.lexsort((tokens, postings.doc_ids))
    bounds = find_run_bounds(
        mark_run_starts(postings.doc_ids[order]) | mark_run_starts(tokens[order])
    )
    first_indices = order[bounds[:-1]]
    weights = np.diff(bounds)
    return [
        postings.doc_ids[first_indices],
        np.repeat(doc_freqs, doc_freqs)[first_indices],
        tokens[first_indices],
        weights,
    ]


def _build_ordered_sets(
    distinct_sets: DataFrame, shared_tokens: DataFrame, least: Fraction
) -> DataFrame:
    """Build the sorted tokens and prefix of each set with enough shared shingles to match."""
    token_lists = (
        shared_tokens.repartition("set_id")
        .groupBy("set_id", "holders", "token")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("set_id")
        .agg(
            F.collect_list(F.struct("holders", "token", "weight")).alias("ordinary"),
            F.sum("weight").alias("weight"),
        )
    )
    numerator, denominator = least.as_integer_ratio()
    min_overlap = F.expr(f"({numerator} * size + {denominator - 1}) div {denominator}")
    tokens = F.sort_array(F.coalesce(F.concat("ordinary", "hot"), "hot"))
    overlap_slack = F.zeroifnull("weight") + F.size("hot") - min_overlap
    return (
        distinct_sets.drop("digest")
        .join(token_lists, "set_id", "left")
        .withColumns({"tokens": tokens, "spare": overlap_slack})
        .filter("spare >= 0")
        .select(
            "set_id",
            "size",
            "copies",
            "tokens",
            _prefix_tokens(F.col("tokens"), F.col("spare")).alias("prefix"),
            (F.size("tokens") + TOKENS_PER_SET).alias("cost"),
        )
    )


def _prefix_tokens(tokens: Column, spare: Column) -> Column:
    """Return the shortest prefix whose weight exceeds ``spare``, the weight a match may lack."""

    def accumulate(acc: Column, token: Column) -> Column:
        count = acc["count"] + (acc["weight"] <= spare).cast("int")
        return F.struct(
            count.alias("count"), (acc["weight"] + token["weight"]).alias("weight")
        )

    initial = F.struct(F.lit(0).alias("count"), F.lit(0).cast("long").alias("weight"))
    return F.slice(
        tokens["token"], 1, F.aggregate(tokens, initial, accumulate)["count"]
    )


def _find_all_links(sets: DataFrame, least: Fraction, block_tokens: int) -> DataFrame:
    """Compare every candidate pair exactly once and return the ``_search_block`` results."""
    assignments = materialize(assign_blocks_by_family(sets, block_tokens))
    return _search_blocks(
        sets,
        plan_block_probes(assignments, find_earlier_blocks(assignments), block_tokens),
        least,
    )


def _find_spanning_links(
    sets: DataFrame, least: Fraction, block_tokens: int
) -> DataFrame:
    """Find enough links to produce the same connected components as ``_find_all_links``.

    Sets in large families first probe a few hubs, which groups most of them into preliminary
    components. The full search then skips only pairs within such a component, which are already
    connected.
    """

    def search(
        assignments: DataFrame, candidate_blocks: DataFrame, searches_home: str = "true"
    ) -> DataFrame:
        return _search_blocks(
            sets,
            plan_block_probes(
                assignments, candidate_blocks, block_tokens, searches_home
            ),
            least,
        )

    in_large_family = -F.col("home.rank") > LARGE_FAMILY_BLOCKS * block_tokens
    assignments, metrics = materialize_with_metrics(
        assign_blocks_by_family(sets, block_tokens), sets=F.count_if(in_large_family)
    )
    if not metrics["sets"]:
        return search(assignments, find_earlier_blocks(assignments))
    large_family_sets = assignments.filter(in_large_family)
    hubs = sample_hubs(large_family_sets, block_tokens)
    hub_links = materialize(
        search(
            hubs, find_candidate_blocks(large_family_sets, hubs), searches_home="false"
        )
    )
    components = connected_components(hub_links.select("set_id", "partner")).toDF(
        "set_id", "clan"
    )
    assignments = materialize(
        assign_blocks_by_component(
            assignments.join(components, "set_id", "left"), block_tokens
        )
    )
    remaining_links = search(
        assignments,
        find_earlier_cross_component_blocks(assignments),
        searches_home="clan IS NULL",
    )
    return remaining_links.union(components.select("set_id", "clan", F.lit(0)))


def _search_blocks(sets: DataFrame, visits: DataFrame, least: Fraction) -> DataFrame:
    def search(rows: pa.Table) -> pa.Table:
        return _search_block(rows, least)

    return (
        visits.join(sets.drop("prefix", "cost"), "set_id")
        .groupBy("block", "share")
        .applyInArrow(search, "set_id long, partner long, links long")
    )


def _search_block(rows: pa.Table, least: Fraction) -> pa.Table:
    """Return each matched set's local component id (``partner``) and linked document count."""
    set_ids, copies, is_indexed, is_probe = (
        rows[name].to_numpy() for name in ("set_id", "copies", "stored", "searches")
    )
    sets, weights = _reindex_tokens(rows)
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(is_probe)
    tree = PrefixTree([sets[row] for row in indexed_rows], weights)
    link_counts = np.zeros(len(set_ids), np.int64)
    component_ids = set_ids.copy()
    for set_index, probe_indices in tree.similar(
        [sets[row] for row in probe_rows], least
    ):
        row, matches = indexed_rows[set_index], probe_rows[probe_indices]
        matches = matches[~is_indexed[matches] | (set_ids[matches] > set_ids[row])]
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        ids_to_merge = sorted_unique(component_ids[np.append(matches, row)])
        if len(ids_to_merge) > 1:
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge[0]
    return pa.table(
        {"set_id": set_ids, "partner": component_ids, "links": link_counts}
    ).filter(link_counts > 0)


def _reindex_tokens(rows: pa.Table) -> tuple[list[OrderedSet], np.ndarray]:
    """Return the sets with tokens reindexed from 0 in global order, and the token weights."""
    token_lists = rows["tokens"].combine_chunks()
    doc_freqs, tokens, weights = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )
    order = np.lexsort((tokens, doc_freqs))
    is_run_start = mark_run_starts(tokens[order])
    token_ids = np.empty_like(order)
    token_ids[order] = np.cumsum(is_run_start) - 1
    token_ids_by_set = np.split(
        token_ids, np.cumsum(token_lists.value_lengths().to_numpy())[:-1]
    )
    return (
        list(map(OrderedSet, token_ids_by_set, rows["size"].to_pylist())),
        weights[order[is_run_start]],
    )


def _build_document_results(
    profiles: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("set_id", "partner")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_results = distinct_sets.join(components, "set_id", "left").join(
        link_counts, "set_id", "left"
    )
    return profiles.join(set_results, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "set_id", "doc_id").alias("component_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
    )
