"""Jobs that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.llm import (
    decontamination,
    language,
    lines,
    minhash,
    packing,
    passages,
    quality,
    sharding,
    simhash,
)
from quayfacts.llm.corpus import read_table, text_or_empty
from quayfacts.llm.encoding import tokenizer_path
from quayfacts.llm.token_counts import UnigramModel, load_sentencepiece_scores
from quayfacts.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def quality_scores(
    spark: SparkSession,
    source_dir: str,
    threshold: float = 0.3,
    max_examples: int = 20_000,
) -> DataFrame:
    """Score every document's quality with a classifier trained on 80% of the labels.

    The remaining 20% are flagged as ``held_out`` for evaluation.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = _fold(5) == 0
    labels = (
        read_table(spark, source_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality.train(docs, labels, max_examples).score(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(
    spark: SparkSession, source_dir: str, shards: int = 16, slack: float = 0.01
) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating identical texts where capacity allows.

    A document's size is its UTF-8 length plus one separator byte. ``law`` names the balancing strategy.
    This strategy does not define how rows are reassigned when a shard is added, so ``grown_shard`` is null.
    """
    text = text_or_empty()
    doc_metadata = materialize(
        read_table(spark, source_dir, "documents")
        .select(
            "doc_id",
            F.octet_length(text).cast("long") + 1,
            F.crc32(text),
            F.unhex(F.sha2(text, 256)),
        )
        .toDF("doc_id", "size", "text_crc32", "digest")
    )
    edges = sharding.build_group_edges(doc_metadata, "digest")
    return sharding.assign_shards(
        doc_metadata.drop("digest"), edges, shards, slack
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(
    spark: SparkSession, source_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate passages and report per-document removal counts and a hash of the remaining text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return passages.remove_repeated_passages(docs, min_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer: str = PIECE_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a SentencePiece vocabulary."""
    model = UnigramModel.of(
        load_sentencepiece_scores(tokenizer_path(tokenizer, tokenizer_dir))
    )
    return model.count_tokens(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_pretokens", "n_tokens"
    )


def near_duplicates(
    spark: SparkSession, source_dir: str, shingle_words: int = 2, min_percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and flag one per group to keep."""
    docs = read_table(spark, source_dir, "documents")
    return minhash.near_duplicate_groups(docs, shingle_words, min_percent)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items and positions."""
    docs, benchmark = (
        read_table(spark, source_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_overlaps"), "overlaps"
    )


def repeated_lines(
    spark: SparkSession, source_dir: str, max_edits: int = 2, min_chars: int = 32
) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, max_edits, min_chars).selectExpr(
        "doc_id",
        "text",
        "size(exact_repeats) AS n_exact_repeats",
        "size(near_repeats) AS n_near_repeats",
    )


def similar_fingerprints(
    spark: SparkSession, source_dir: str, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Compute SimHash fingerprints and group documents within Hamming distance ``radius``."""
    fingerprints = materialize(
        simhash.fingerprints(read_table(spark, source_dir, "documents"))
    )
    return simhash.find_near_groups(fingerprints, radius, blocks)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with Bloom filters trained on 75% of the documents.

    The remaining 25% are flagged as ``held_out`` for evaluation.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = _fold(4) == 2
    predictions = language.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession,
    source_dir: str,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer: str = BYTE_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build a packing plan that assigns document chunks to training sequences with little padding.

    The plan stores a checksum of each chunk's token ids instead of the ids themselves.
    """
    docs = read_table(spark, source_dir, "documents")
    chunks = packing.token_pieces(
        docs, tokenizer_path(tokenizer, tokenizer_dir), capacity, end_id
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack(chunk_metadata, capacity, packing.choose_num_groups(docs))


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id is treated as an empty string."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
