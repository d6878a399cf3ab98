"""SimHash near-deduplication (Charikar, 2002): group documents whose fingerprints are within a small Hamming distance.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. `covering` finds the edges.

Text is tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size forms one shingle.
Null or empty text has fingerprint 0, which is matched like any other. Long texts are not truncated. A bit set in
exactly half of the shingle hashes is 0. Rows with the same `doc_id` and `text` count as one document. Null ids sort
last, and ties between ids are broken by a hash of the text. Empty input returns no rows. Other columns pass through
unchanged regardless of their names.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candleworks.functions import ColumnOrName
from candleworks.llm.covering import find_spanning_edges
from candleworks.llm.expressions import null_as_empty
from candleworks.llm.identity import (
    DOCUMENT_KEY,
    content_hash,
    materialize_keys,
    document_join_condition,
    text_hash,
    exclude_documents,
)
from candleworks.operators.components import connected_components
from candleworks.operators.keyed import first_by_key, join_lookup
from candleworks.scratch import materialize


def simhash(text: ColumnOrName, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a 64-bit fingerprint as the bitwise majority of the XXH64 shingle hashes, including repeated shingles."""

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    @F.arrow_udf("bigint")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(content.as_py()) for content in texts], pa.int64()
        )

    return simhash_texts(null_as_empty(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's document key, `fingerprint` and `keeper`, the key of its group's first (canonical) document.

    Groups are the connected components of the graph linking fingerprints within Hamming distance `max_distance`.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", text_hash(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )

    grouped = distinct_fingerprints.join(components, "fingerprint", "left")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical = join_lookup(
        grouped,
        grouped.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    return join_lookup(
        fingerprints, canonical.select("fingerprint", "keeper"), ["fingerprint"]
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("keeper").dropFields("unnamed").alias("keeper")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep each group's canonical document unchanged. If that document has several rows, keep only one."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = (F.col("keeper") == F.struct(*DOCUMENT_KEY)).alias("kept")
    duplicates = materialize(
        groups.groupBy(*DOCUMENT_KEY, is_canonical)
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_rows = exclude_documents(documents, duplicates)
    if duplicates.filter("kept").isEmpty():
        return unique_rows
    keys = materialize_keys(duplicates.filter("kept"))
    repeated_rows = documents.join(
        keys, document_join_condition(documents, keys), "left_semi"
    ).select(
        "doc_id",
        text_hash(),
        content_hash(documents).alias("order"),
        F.struct(documents["*"]).alias("row"),
    )
    return unique_rows.union(
        first_by_key(repeated_rows, DOCUMENT_KEY, "order").select("row.*")
    )
