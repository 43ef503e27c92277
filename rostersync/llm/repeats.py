"""Find the fingerprints in each document that occur more than once in the corpus.

There is about one fingerprint per word, so they are shuffled as arrays, one per text chunk and key
bucket, rather than one per row. The bucket count scales with the corpus, so bucket size stays bounded.

Hot keys are resolved before the shuffle to avoid skew. Two occurrences are enough for a key's bucket
to detect the duplicate; the rest need no further check and are spread over bypass buckets with
negative ids. A passage shared by a third of the corpus thus sends its bucket two occurrences per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.arrays import iter_chunks, flatten, run_offsets, to_lists
from rostersync.llm.tables import shuffle_partitions, store
from rostersync.operators.joins import union_all

# Maps a chunk of documents to equal-length arrays: ``key``, ``doc_id`` and any value column to return.
Extractor = Callable[[pa.RecordBatch], dict[str, np.ndarray]]

_KEYS_PER_BUCKET = 1_000_000


def find_duplicate_keys(
    docs: DataFrame,
    extract: Extractor,
    value_col: str,
    expected_keys: int,
    passes: int = 1,
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate keys, with a sorted array of those keys' ``value_col`` values.

    ``expected_keys`` is an estimate that sets the number of buckets. Each of the ``passes`` reads
    all texts and shuffles a subset of the keys, which divides scratch disk usage by the number of
    passes. Neither setting affects the result.
    """
    buckets = max(
        expected_keys // (passes * _KEYS_PER_BUCKET) + 1, 2 * shuffle_partitions(docs)
    )
    fields = list(dict.fromkeys(["key", "doc_id", value_col]))
    bucketed_schema = ", ".join(
        ["bucket int", *(f"{name} array<long>" for name in fields)]
    )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        doc_ids = flatten(bucket["doc_id"])
        values = flatten(bucket[value_col])
        if bucket["bucket"][0].as_py() >= 0:
            duplicate_mask = _is_duplicate(flatten(bucket["key"]))
            doc_ids = doc_ids[duplicate_mask]
            values = values[duplicate_mask]
        return pa.table({"doc_id": doc_ids, "found": values})

    def run_pass(turn: int) -> DataFrame:
        assign_buckets = partial(
            _bucket_by_key,
            extract=extract,
            fields=fields,
            buckets=buckets,
            turn=turn,
            passes=passes,
        )
        # Bypass routing depends on row order, so sort to keep bucket assignment deterministic across task retries.
        bucketed = docs.sortWithinPartitions("doc_id").mapInArrow(
            assign_buckets, bucketed_schema
        )
        return store(
            bucketed.groupBy("bucket").applyInArrow(
                find_bucket_duplicates, "doc_id long, found long"
            )
        )

    duplicates = union_all(*map(run_pass, range(passes)))
    # A document's values are bounded by its text length and spread over too many tasks for partial aggregation to help.
    by_document = duplicates.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(F.sort_array(F.collect_list("found")).alias(value_col))


def _bucket_by_key(
    batches: Iterable[pa.RecordBatch],
    extract: Extractor,
    fields: list[str],
    buckets: int,
    turn: int,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    hot_keys = pa.array([], pa.int64())
    for chunk in iter_chunks(batches, "text"):
        columns = extract(chunk)
        selected_indices = np.flatnonzero((columns["key"] >> 48) % passes == turn)
        keys = columns["key"][selected_indices]
        is_known_duplicate = _is_third_or_later(keys) | pc.is_in(
            keys, hot_keys
        ).to_numpy(zero_copy_only=False)
        hot_keys = pc.unique(keys[is_known_duplicate])
        bypass_bucket = (
            -1 - xxhash.xxh32_intdigest(chunk["doc_id"].to_numpy().tobytes()) % buckets
        )
        bucket_ids = np.where(is_known_duplicate, bypass_bucket, keys % buckets).astype(
            np.min_scalar_type(-buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bounds = run_offsets(bucket_ids[order])
        list_columns = {
            name: to_lists(columns[name][selected_indices[order]], bounds)
            for name in fields
        }
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **list_columns}
        )


def _is_third_or_later(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    mask = np.zeros(len(keys), bool)
    mask[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = True
    return mask


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    return pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False)
