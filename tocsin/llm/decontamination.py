"""Finding benchmark passages in a corpus with a prefix-filtered set join, in built-in functions alone.

Each window of a benchmark item is a set of word shingles. If a text must contain ``o`` of a set's ``n`` elements, it
contains one of any ``n - o + 1`` of them: the *prefix*, best taken from the rarest (Chaudhuri, Ganti and Kaushik,
2006). A window must be contained whole, so its rarest shingle is all the prefix it needs. The join goes in four steps:

1. Count the benchmark's shingles over the whole corpus, and order each window's shingles by that count.
2. Join the shingles of the documents to the prefixes.
3. Keep a match if the document is long enough and has room for the window before and after the shingle.
4. Cut that window out of the document and compare its words with the item's.

The corpus is read twice. While the prefixes measure small enough to broadcast, no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tocsin.llm.frames import ascii_lower, filter_by_doc_ids
from tocsin.operators.lookups import fits_broadcast, join_lookup
from tocsin.session import materialize

# Digits, lower-case ASCII letters and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLE_WORDS = 3


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    ).alias("words")


def _shingle_hash(width: int) -> Column:
    """The hash of the ``width`` words from ``position`` on, or of as many as there are."""
    return xxhash64(*[get("words", col("position") + step) for step in range(width)])


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = F.slice("words", "start", window_words)
    windows = items.withColumn("start", explode(starts))
    return windows.select(
        "item_id",
        array_join(window, " ").alias("passage"),
        size(window).alias("length"),
    )


def _document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """One row per word and shingle width, and at least one per document."""
    places = texts.select(
        "*",
        size("words").alias("n_words"),
        posexplode_outer("words").alias("position", "word"),
    )
    hashes = [_shingle_hash(width) for width in widths]
    return places.withColumn(
        "shingle", explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    ).drop("word")


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """The rarest shingle of each window, with its offset there and the window's length."""
    offsets = sequence(lit(0), greatest(col("length") - _SHINGLE_WORDS, lit(0)))
    elements = windows.select(
        "*", split("passage", " ").alias("words"), explode(offsets).alias("position")
    )
    elements = elements.select(
        "passage", "length", "position", _shingle_hash(_SHINGLE_WORDS).alias("shingle")
    )
    seen = join_lookup(
        shingles.select("shingle"),
        elements.select("shingle").distinct(),
        ["shingle"],
        "inner",
    )
    counted = join_lookup(
        elements, materialize(seen.groupBy("shingle").count()), ["shingle"]
    )
    by_rarity = struct(
        coalesce("count", lit(0)), "shingle", col("position").alias("offset")
    )
    rarest = counted.groupBy("passage", "length").agg(F.min(by_rarity).alias("rarest"))
    return rarest.select("rarest.shingle", "rarest.offset", "length").distinct()


def _find_candidate_passages(
    texts: DataFrame, shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """The passages of each document that hold a prefix in the right place, or else a row without a passage."""
    small = fits_broadcast(prefixes)
    start = col("position") - col("offset")
    long_enough = col("length") <= col("n_words")
    has_room = start.between(0, col("n_words") - col("length"))
    probes = shingles if small else shingles.drop("words")
    probed = join_lookup(
        probes, prefixes, ["shingle"], condition=long_enough & has_room, small=small
    )
    found = probed.filter("length IS NOT NULL OR coalesce(position, 0) = 0")
    found = found.withColumn("span", struct(start.alias("start"), "length"))
    if not small:
        # Shuffling the words along with each shingle would be quadratic, so they are fetched once per document.
        spans = found.groupBy(col("doc_id").alias("owner")).agg(
            collect_set("span").alias("spans")
        )
        found = texts.join(spans, col("doc_id").eqNullSafe(col("owner"))).withColumn(
            "span", explode("spans")
        )
    passage = array_join(
        F.slice("words", col("span.start") + 1, col("span.length")), " "
    )
    return found.select(
        "doc_id", size("words").alias("n_words"), "span", passage.alias("passage")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Report, for each of ``documents`` (doc_id, text), the windows of ``benchmark`` (item_id, text) that it holds.

    A window is ``window_words`` successive words of an item, or all words of a shorter item. The result has
    ``n_words``; ``spans``, the start and length in words of each occurrence; ``n_hit``, the words they cover;
    ``item_ids``, as sorted strings; and ``contaminated``, true if at least ``min_hit_percent`` of the words are hit.

    Null and empty texts have no words and match nothing; texts of any length are read whole. Rows that share a
    ``doc_id``, null too, are reported as one document. Repeated items count once, and an item without an id hits
    words but is not listed. Ties in rarity do not affect the result. An empty benchmark leaves every document
    clean, an empty corpus gives no rows, and other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_benchmark_windows(benchmark, window_words).distinct())
    widths = [
        row[0]
        for row in windows.select(least("length", lit(_SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    texts = documents.select("doc_id", _words())
    shingles = _document_shingles(texts, widths or [_SHINGLE_WORDS])
    candidates = _find_candidate_passages(
        texts, shingles, materialize(_select_rarest_shingles(windows, shingles))
    )
    verified = join_lookup(candidates, windows, ["passage"])
    report = verified.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        sort_array(collect_set(when(col("length").isNotNull(), col("span")))).alias(
            "spans"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    report = report.withColumn("n_hit", size(array_distinct(covered)).cast("bigint"))
    enough = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    return report.withColumn("contaminated", (col("n_hit") > 0) & enough)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Return, with all their columns, the documents whose id :func:`find_contamination` does not call contaminated."""
    report = find_contamination(documents, benchmark, window_words, min_hit_percent)
    return filter_by_doc_ids(
        documents,
        materialize(report.filter("contaminated").select("doc_id")),
        "left_anti",
    )
