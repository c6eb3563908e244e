"""Near-duplicate detection using an exact Jaccard join on word shingles, with multiple prefix filters.

If two sets meet the similarity threshold, their prefixes share a token under any global token ordering.
The first ordering sorts shingles by exact corpus frequency, rarest first, and its prefix tokens are the
bucket keys. A candidate pair from a bucket must also share a prefix token under each additional ordering
before its sets are fetched and compared (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013).

Every ordering starts with the shingles that occur in only one document. These cannot match, so they are
never stored, and a document whose prefix consists entirely of them skips the join.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from fleetgauge.llm.blocks import (
    BLOCK_BYTES,
    KEY_VALUE_DTYPE,
    Blocks,
    add_values,
    build_records,
    short_key_mask,
    compute_size_bytes,
)
from fleetgauge.llm.frames import checkpoint_and_release, select_texts
from fleetgauge.llm.linking import (
    find_candidate_pairs,
    min_per_component,
    link_buckets,
    join_pair_attributes,
)
from fleetgauge.llm.words import Words
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import summarize

_LENGTH_FILTER_SQL = "a.n <= b.largest_partner AND b.n <= a.largest_partner"
_OVERLAP_SQL = "bigint(size(array_intersect(of_a.tokens, of_b.tokens)))"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_orderings: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lower-cased; a shorter text forms one shingle. Shingles are identified by 64-bit
    hashes. Two documents match if their Jaccard similarity is at least ``threshold``, using exact
    arithmetic. Texts without words never match, nor do rows with a null id, whose component is null.
    Rows that share an id are each matched on their own text. Neither ``num_orderings`` nor
    ``block_bytes`` changes the result.
    """
    join = _PrefixFilterJoin(
        documents, shingle_words, threshold, num_orderings, block_bytes
    )
    labels_df = link_buckets(
        join.members,
        "n / greatest(largest_partner, 1)",
        _LENGTH_FILTER_SQL,
        join.confirm,
    )
    components_df = join.sets.join(
        min_per_component(labels_df, join.sets, "first_id").hint("merge"),
        "node",
        "left",
    )
    return join.per_document(components_df, "coalesce(least, first_id)", "component_id")


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_orderings: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and each row's set id, matching as in ``find_near_duplicates``.

    Documents with identical sets are represented by their minimum id. The first DataFrame has ``doc_id``,
    a greater ``other_id`` and their ``similarity``; the second has ``doc_id``, ``n_shingles`` and ``set_id``.
    A group of n distinct near-duplicates can produce O(n^2) pairs, so use ``find_near_duplicates`` to find groups.
    """
    join = _PrefixFilterJoin(
        documents, shingle_words, threshold, num_orderings, block_bytes
    )
    pairs_df = join.confirm(
        find_candidate_pairs(join.members, _LENGTH_FILTER_SQL)
    ).selectExpr(
        "least(of_a.first_id, of_b.first_id) AS doc_id",
        "greatest(of_a.first_id, of_b.first_id) AS other_id",
        f"{_OVERLAP_SQL} / (of_a.n + of_b.n - {_OVERLAP_SQL}) AS similarity",
    )
    return pairs_df, join.per_document(join.sets, "first_id", "set_id")


class _PrefixFilterJoin:
    """Join state: ``sets`` has one node per distinct matchable set, and ``members`` buckets them by prefix token."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        num_orderings: int,
        block_bytes: int,
    ) -> None:
        if not 0 < threshold <= 1 or min(width, num_orderings) < 1:
            raise ValueError(
                "threshold must be over 0 and at most 1; shingle_words and orders must be positive"
            )
        min_similarity = Fraction(threshold).limit_denominator(1_000_000)
        # Two sets match if their overlap is at least this fraction of the sum of their sizes.
        self._part, self._whole = (
            min_similarity / (1 + min_similarity)
        ).as_integer_ratio()
        self._profiles = checkpoint_and_release(
            _profiles(
                select_texts(documents),
                width,
                min_similarity,
                num_orderings,
                block_bytes,
            )
        )
        sets_df = summarize(
            self._profiles.filter("size(tokens) > 0"),
            ["fingerprint"],
            first_id="min(doc_id)",
            shares=salt_bitmask_sql("doc_id"),
            set="first(struct(n_shingles AS n, tokens, prefixes))",
        )
        self.sets = checkpoint_and_release(
            sets_df.select(
                F.monotonically_increasing_id().alias("node"), "*", "set.*"
            ).drop("set")
        )

        prefix_tokens_df = self.sets.selectExpr(
            "node",
            "n",
            "size(tokens) AS shared",
            "posexplode(prefixes[0]) AS (at, bucket)",
        )
        # Positional filter: the tokens from the first common one onwards bound the overlap, and so a match's size.
        max_match_size_sql = f"bigint(shared - at) * {self._whole} DIV {self._part} - n AS largest_partner"
        self.members = prefix_tokens_df.selectExpr(
            "bucket", "node", "n", max_match_size_sql
        )

    def confirm(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filter under every additional ordering and meet the threshold."""
        extra_prefixes_df = self.sets.selectExpr(
            "node", "slice(prefixes, 2, size(prefixes)) AS prefixes"
        )
        overlaps_sql = (
            "zip_with(of_a.prefixes, of_b.prefixes, (x, y) -> arrays_overlap(x, y))"
        )
        candidates_df = (
            join_pair_attributes(pairs_df, extra_prefixes_df)
            .filter(f"forall({overlaps_sql}, met -> met)")
            .select(*pairs_df.columns)
        )
        pair_tokens_df = join_pair_attributes(
            candidates_df, self.sets.select("node", "first_id", "n", "tokens")
        )
        return pair_tokens_df.filter(
            f"{_OVERLAP_SQL} * {self._whole} >= (of_a.n + of_b.n) * {self._part}"
        )

    def per_document(
        self, sets_df: DataFrame, value_sql: str, output_col: str
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and its set's ``value_sql``, or its own id if it cannot match."""
        matchable_df = self._profiles.filter("size(tokens) > 0").select(
            "doc_id", "n_shingles", "fingerprint"
        )
        values_df = sets_df.selectExpr(
            "fingerprint", "shares", f"{value_sql} AS {output_col}"
        )
        joined_df = salted_join(
            matchable_df, values_df, ["fingerprint"], spread_by="doc_id"
        ).select("doc_id", "n_shingles", output_col)
        return joined_df.union(
            self._profiles.filter("size(tokens) = 0").select(
                "doc_id", "n_shingles", "doc_id"
            )
        )


def _profiles(
    texts_df: DataFrame,
    width: int,
    min_similarity: Fraction,
    num_orderings: int,
    block_bytes: int,
) -> DataFrame:
    """Compute each row's set size and, if it can match, its shared ``tokens`` and their ``prefixes`` per ordering."""
    total_bytes = compute_size_bytes(texts_df)
    blocks = Blocks.sized(texts_df, total_bytes, block_bytes)
    key_mask = short_key_mask(total_bytes)

    def build_count_records(tokens: np.ndarray) -> np.ndarray:
        return build_records(KEY_VALUE_DTYPE, key=tokens & key_mask, value=1)

    def profile_block(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        row_indices, tokens = _build_shingle_sets(block, width)
        frequencies = lookup_counts(build_count_records(tokens))["value"]
        set_sizes = np.bincount(row_indices, minlength=len(block))
        shared_counts = np.bincount(row_indices[frequencies > 1], minlength=len(block))
        # A match shares at least k = ceil(min_similarity * size) tokens, so one must precede the last k - 1.
        prefix_sizes = np.maximum(
            shared_counts
            + (-set_sizes * min_similarity.numerator // min_similarity.denominator)
            + 1,
            0,
        )
        prefix_sizes *= (set_sizes > 0) & block["doc_id"].is_valid().to_numpy()
        shared_counts *= prefix_sizes > 0

        is_matchable = (frequencies > 1) & (prefix_sizes > 0)[row_indices]
        row_indices, tokens, frequencies = (
            row_indices[is_matchable],
            tokens[is_matchable],
            frequencies[is_matchable],
        )
        offsets = lengths_to_offsets(shared_counts)
        sort_keys = [
            frequencies,
            *(
                mix64(tokens + np.uint64(ordering))
                for ordering in range(1, num_orderings)
            ),
        ]
        # The sort is stable, so tokens of equal frequency stay in hash order.
        sorted_tokens = np.stack(
            [tokens[np.lexsort((sort_key, row_indices))] for sort_key in sort_keys]
        ).view(np.int64)
        starts = (offsets[:-1, None] + np.arange(num_orderings) * len(tokens)).ravel()
        lengths = np.repeat(prefix_sizes, num_orderings)
        prefixes = to_list_array(
            lengths_to_offsets(lengths),
            sorted_tokens.ravel()[concat_ranges(starts, lengths)],
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": set_sizes,
                "tokens": to_list_array(offsets, sorted_tokens[0]),
                "prefixes": to_list_array(
                    np.arange(len(block) + 1) * num_orderings, prefixes
                ),
            }
        )

    counts = blocks.pool(
        lambda block: build_count_records(_build_shingle_sets(block, width)[1]),
        add_values,
    )
    schema = (
        "doc_id long, n_shingles long, tokens array<long>, prefixes array<array<long>>"
    )
    # A set with a shingle found in no other document has no exact duplicate, so give it a unique fingerprint.
    unique_suffix_sql = (
        "IF(size(tokens) = n_shingles, -1, monotonically_increasing_id())"
    )
    fingerprint_sql = f"concat_ws(':', xxhash64(tokens), xxhash64(n_shingles, tokens), {unique_suffix_sql}) AS fingerprint"
    return blocks.map(profile_block, schema, counts).selectExpr("*", fingerprint_sql)


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, shingle hash) pairs as two parallel arrays."""
    words = Words(block["text"], lower=True)
    is_shingle_start = words.room >= width
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    tokens, token_indices = np.unique(
        words.shingles(width)[is_shingle_start], return_inverse=True
    )
    pairs = np.sort(words.owners[is_shingle_start] << 32 | token_indices)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, tokens[pairs & 0xFFFFFFFF]
