"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "12 345 !!! ...",
    "x",
    "\0\0\0",
    "Ünï  cödé  and  wide\u0085 spaces\n\n  it's <|endoftext|> 漢字 😀 İß",
]

# Column names that the operators use for output and intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "id mark _found node row words line place key digest bucket score kept spans shard slot draw weight "
    "group piece offset start content position count n_tokens overlaps lang_pred fingerprint"
).split()


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Document],
    num_partitions: int = 3,
    **extra_columns: Sequence,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or require quoting."""
    return docs.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_edge_case_documents(first_id: int) -> list[Document]:
    """Return the edge-case texts as documents with IDs starting at ``first_id``."""
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghé"
) -> list[str]:
    """Generate random words of 2 to 7 characters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate a line of space-separated random words."""
    return " ".join(random_words(rng, num_words, alphabet))


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``tokens`` with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(tokens) + 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + num_deleted] = rng.choices(
            vocabulary, k=num_inserted
        )
    return tokens


def read_sample_table(sample_dir, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(sample_dir / f"{name}.parquet").to_pylist()


def read_sample_documents(sample_dir) -> list[Document]:
    """Read the sample documents as ``(doc_id, text)`` tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]


def count_candidate_pairs(members: DataFrame, group_column: str) -> int:
    """Count the pairs of a probe row and an indexed row that share a group."""
    pair_counts = members.groupBy(group_column).agg(
        F.expr("count_if(probes) * count_if(indexed) AS pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
