"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. Its
result is written to Parquet and read back, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.llm import decontamination, language, lines, minhash, packing
from quayfacts.llm.corpus import read_table
from quayfacts.llm.encoding import tokenizer_path
from quayfacts.llm.jobs import BYTE_TOKENIZER
from quayfacts.scratch import resolve_output_location, scratch_scope
from quayfacts.sinks import write_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and keep documents in a recognized language.

    Documents are dropped if their text is null, has no letters or is in an unknown language. A null ``lang``
    does not exclude a document, but if every ``lang`` is null there is no training data and the result is empty.
    """
    return language.train(docs).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and recompute ``n_chars`` if present.

    Documents that are null, blank or empty after deduplication are dropped.
    """
    deduplicated = lines.deduplicate_doc_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the first document, per cluster of near-duplicates (80% five-word shingle overlap)."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 11 of 13 consecutive words with an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign each chunk of token ``ids`` a position in a sequence.

    Use ``packing.assemble`` to combine the chunks into one padded row per sequence.
    """
    chunks = packing.token_pieces(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(chunks, SEQUENCE_TOKENS, packing.choose_num_groups(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes to a new subdirectory named after it, under ``output_dir`` or, by default, the shared
    scratch directory. A stage fails if its subdirectory already exists.
    """
    output = resolve_output_location(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), output / name, "errorifexists"
            )
    return docs
