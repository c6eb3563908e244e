"""Arrow functions that run in Python on the executors, solely to reduce a partition before a shuffle.

The module is pickled by value and shipped with the job, so executors don't need the library installed.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches held in memory at once: two million rows at Spark's default batch size.
BATCHES_PER_CHUNK = 200


def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, linking every non-root node to the minimum node of its local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("node", "parent")
        )
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )


def is_first_copy(*keys: pa.Array) -> pa.Array:
    """Flag the first occurrence of each combination of ``keys`` in the batch, treating nulls as equal."""
    columns = {f"key{index}": key for index, key in enumerate(keys)}
    row_indices = np.arange(len(keys[0]))
    groups = pa.table({**columns, "row": row_indices}).group_by(
        list(columns), use_threads=False
    )
    return pa.array(
        np.isin(row_indices, groups.aggregate([("row", "min")])["row_min"].to_numpy())
    )
