"""Finding benchmark passages in a corpus by spaced seeds, even if some of their words were replaced.

A mask picks some positions of a short stretch of words and ignores the others, and a *seed* is the hash
of what it picks. The masks are chosen so that every overlap leaves at least one seed intact, wherever
its substitutions fall (Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams", 2003). Seeds of
the corpus are joined to those of the benchmark, and the words around each hit are then compared.

Everything is built-in expressions. While the benchmark can be broadcast, no text leaves its task.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.llm.corpus import (
    KEY,
    join_doc_results,
    key_columns,
    bind_once,
    text_or_empty,
    exclude_docs,
    split_words,
    shuffle_cleanup_scope,
)
from quayfacts.scratch import materialize

# A benchmark with more seeds than this is joined by a shuffle instead of a broadcast.
MAX_BROADCAST_SEEDS = 4_000_000


def _mask_positions(mask: str) -> list[int]:
    return [position for position, sign in enumerate(mask) if sign == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    In a mask, ``#`` is a word that counts and ``-`` one that is ignored. Masks that could miss an
    overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    @property
    def shortest_mask(self) -> int:
        """The fewest words that a seed spans."""
        return min(map(len, self.masks))

    def __post_init__(self):
        seeds = [
            {start + position for position in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {replaced}."
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Every row of ``docs`` with whether it is ``contaminated``, and its ``overlaps`` in order.

    ``benchmark`` has an ``item_id`` and a ``text``. Words are runs of letters and digits in any case, and
    a position past the end of either text counts as differing. An item that is too short for that must
    occur whole. One that is shorter than a mask, or null, matches nothing, and repeated items count once.

    There is one overlap for each item and alignment. It has the document's ``first_word`` and
    ``last_word`` that agree within a qualifying window, counted from 0, and the ``item_id``.
    """

    def results(found: Column) -> dict[str, Column]:
        overlaps = F.coalesce(found["overlaps"], F.array())
        return {"contaminated": F.size(overlaps) > 0, "overlaps": overlaps}

    return join_doc_results(
        docs, _compute_overlaps(docs, benchmark, rule, max_broadcast_seeds), results
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_overlaps`` finds none."""
    return exclude_docs(
        docs, _compute_overlaps(docs, benchmark, rule, max_broadcast_seeds)
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, max_broadcast_seeds: int
) -> DataFrame:
    """The ``overlaps`` of each ``KEY`` that has any."""
    words = split_words(text_or_empty()).alias("words")
    agreeing = rule.window - rule.substitutions
    texts = docs.select(*key_columns(), "text")
    probes = _explode_seeds(texts.select(*KEY, words), rule)
    with shuffle_cleanup_scope(docs.sparkSession):
        items = materialize(
            benchmark.select("item_id", words)
            .where(F.size("words") >= min(agreeing, rule.shortest_mask))
            .distinct()
            .withColumn("item", F.xxhash64("item_id", "words"))
        )
        index = materialize(
            _explode_seeds(items, rule).selectExpr(
                "seed", "item", "position AS item_position"
            )
        )
        if index.count() <= max_broadcast_seeds:
            hits = probes.join(F.broadcast(index), "seed")
        else:
            hit = F.struct("position", "item", "item_position")
            per_document = (
                probes.join(index, "seed")
                .groupBy(*KEY)
                .agg(F.collect_list(hit).alias("hits"))
            )
            hits = (
                texts.join(per_document, list(KEY))
                .select(*KEY, "hits", words)
                .select("*", F.inline("hits"))
            )
        verified = (
            hits.select(
                *KEY,
                "item",
                "position",
                "item_position",
                _context_words("words", "position", rule).alias("found"),
            )
            .join(items.withColumnRenamed("words", "item_words"), "item")
            .withColumn("expected", _context_words("item_words", "item_position", rule))
            .withColumn(
                "bounds",
                _match_bounds(F.least(F.size("item_words"), F.lit(agreeing)), rule),
            )
            .groupBy(*KEY, "item", "item_id", F.expr("position - item_position"))
            .agg(
                F.min("bounds.first").alias("first_word"),
                F.max("bounds.last").alias("last_word"),
            )
            .where("first_word IS NOT NULL")
        )
        overlaps = F.sort_array(
            F.collect_list(F.struct("first_word", "last_word", "item_id"))
        )
        return materialize(
            verified.groupBy(*KEY).agg(overlaps.alias("overlaps")), lasting=True
        )


def _explode_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Each row with the ``seed`` of every mask at every ``position`` of its ``words``."""
    hashes = (
        f"xxhash64({number}, {', '.join(f'get(words, position + {offset})' for offset in _mask_positions(mask))})"
        for number, mask in enumerate(rule.masks)
    )
    positions = f"explode_outer(sequence(0, greatest(size(words) - {rule.shortest_mask}, 0))) AS position"
    return texts.selectExpr("*", positions).selectExpr(
        "*", f"explode(array({', '.join(hashes)})) AS seed"
    )


def _context_words(words: str, position: str, rule: OverlapRule) -> Column:
    """The words of all windows that can hold a seed at this position. Past the ends they are null."""
    offsets = range(rule.shortest_mask - rule.window, rule.window)
    return F.expr(
        f"array({', '.join(f'get({words}, {position} + {offset})' for offset in offsets)})"
    )


def _match_bounds(needed: Column, rule: OverlapRule) -> Column:
    """The ``first`` and ``last`` of any ``needed`` words in one window that are ``found`` as ``expected``."""
    start = F.col("position") + rule.shortest_mask - rule.window
    places = F.transform(
        "found", lambda word, i: F.when(word == F.col("expected")[i], start + i)
    )

    def bounds(agreeing: Column) -> Column:
        firsts = F.filter(
            agreeing,
            lambda place, i: F.get(agreeing, i + needed - 1) - place < rule.window,
        )
        lasts = F.filter(
            agreeing,
            lambda place, i: place - F.get(agreeing, i - needed + 1) < rule.window,
        )
        return F.struct(
            F.array_min(firsts).alias("first"), F.array_max(lasts).alias("last")
        )

    return bind_once(F.array_compact(places), bounds)
