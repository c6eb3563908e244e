"""Small test corpora. All texts are synthetic."""

import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

from tests.stopping import fail_first_task_attempt

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words",
    "two\twords\n",
    "É é İ ß no\xa0break wide\u2003space",
    "nul\x00byte nul\x00 nul",
    "📶 emoji 𠀀 and 漢字",
    "abcdefgh abcdefghi abcdefghj " + "x" * 5_000,
]
# Column names that the operators use internally.
CLASHING_NAMES = (
    "block",
    "bucket",
    "digest",
    "dropped",
    "hash",
    "held_out",
    "lines",
    "node",
    "rank",
    "row",
    "a.b",
)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, length, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or duplications."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([random_words(rng, 1), [], [words[pos]] * 2])
    return words


def table(spark, rows, id_column="doc_id", num_partitions=3):
    """Build a DataFrame from (id, text) pairs, with extra columns that collide with the operators' internal names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(
        num_partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def make_flaky_df(spark, rows):
    """Like ``table``, but every task fails once. Drops ``a.b``, as Spark cannot pass dotted column names to Python."""
    return fail_first_task_attempt(table(spark, rows).drop("a.b"))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, testing all pairs with ``has_edge``."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return component_ids
