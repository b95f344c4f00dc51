"""Quality filters that compare a document's character and word distributions to its language's.

Uses only built-in Spark SQL functions. Texts are scanned, but only counts are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    median,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from isotherm.llm.frames import (
    WORD_PATTERN,
    count_covered_positions,
    let,
    lookup_join,
    evaluate_once,
    total,
    clean_text,
    with_results,
    extract_words,
)
from isotherm.sources.storage import materialize

# Lowercase and caseless letters, whitespace, uppercase letters, digits, and common punctuation.
# All remaining characters form one additional class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\s\p{Z}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
NOT_A_SYMBOL = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8
WORD_BUCKETS = 128


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, maximum Jensen-Shannon distances, and minimum lengths to compute them."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.18
    max_word_distance: float = 0.35
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50


def build_language_references(
    docs: DataFrame, common_words: int = 16, coverage: float = 0.5
) -> DataFrame:
    """Compute reference ``character_shares``, ``common_words`` and ``word_shares`` per ``lang``.

    The top few words cover too little of a language for their absence to flag an outlier, so the
    next most frequent are added as ``pooled_words`` until ``coverage`` of the language's word
    occurrences is reached or no recurring word is left. They share one bin, ``pooled_share``,
    because each is individually too rare to be expected in a text.

    All of ``docs`` are used. Character shares are medians over documents, which makes them robust
    to low-quality text. They are rounded first to limit the median's state to about a thousand
    counters. Common words are alphabetic and case-sensitive. A null language has no common words.
    """
    texts = docs.select("lang", clean_text().alias("text")).filter("text != ''")
    texts, shares = evaluate_once(
        texts, _normalise_counts(_count_character_classes(col("text")))
    )
    medians = (median(F.round(shares[i], 3)) for i in range(len(CHARACTER_CLASSES) + 1))
    char_shares = texts.groupBy("lang").agg(
        _normalise_counts(array(*medians)).alias("character_shares")
    )

    words = docs.filter("lang IS NOT NULL").select(
        "lang", explode(extract_words(clean_text()))
    )
    counts = words.toDF("lang", "word").groupBy("lang", "word").count()
    # Also count every word under a null key, so that row holds the language's total.
    explode_expr = r"explode(IF(word RLIKE r'^\p{L}{1,40}$', array(word, NULL), array(NULL))) AS word"
    counts = counts.selectExpr("lang", explode_expr, "count")
    counts = materialize(counts.groupBy("lang", "word").agg(F.sum("count").alias("n")))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    top_words = counts.withColumn("rank", rank).filter(col("rank") <= common_words + 1)
    entry = when(col("word").isNotNull(), struct("rank", "word", "n"))
    word_lists = top_words.groupBy("lang").agg(
        sort_array(collect_list(entry)), F.max("n")
    )
    word_lists = word_lists.toDF("lang", "top", "n_words").join(
        _select_common_words(counts, coverage), "lang", "left"
    )
    pool_expr = "filter(coalesce(covering, array()), entry -> NOT array_contains(top.word, entry.word))"
    vocabulary = word_lists.withColumn("pool", expr(pool_expr)).selectExpr(
        "lang",
        "top.word AS common_words",
        "transform(top.n, n -> n / n_words) AS word_shares",
        "pool.word AS pooled_words",
        "aggregate(pool.n, 0L, (so_far, n) -> so_far + n) / n_words AS pooled_share",
    )
    return char_shares.join(vocabulary, "lang", "left")


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the base counts, the two distances from ``references`` and the ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.

    ``character_distance`` and ``word_distance`` range from 0 to 1. A distance is null, and its
    check is skipped, if the text is too short or the language has no reference. Short texts deviate
    from the reference by chance alone, so the thresholds are widened by the sampling error.
    Rows are evaluated independently, so ids do not matter and empty input gives an empty result.
    """
    references = materialize(
        references.withColumn("pooled_words", _build_hash_buckets(col("pooled_words")))
    )
    n_common = references.agg(F.max(size("common_words"))).first()[0] or 0
    df, reference = lookup_join(docs, references, col("doc_id"), lang=col("lang"))
    df, text = evaluate_once(df, clean_text())
    df, char_counts = evaluate_once(df, _count_character_classes(text))
    df, word_counts = _with_word_counts(df, text, reference, n_common)

    n_words = word_counts["n_words"]
    n_characters = total(char_counts)
    word_shares = transform(word_counts["common"], lambda n: n / n_words)
    expected_shares = array_append(reference["word_shares"], reference["pooled_share"])
    character_distance = when(
        n_characters >= max(rules.min_characters_to_compare, 1),
        jensen_shannon_distance(
            _normalise_counts(char_counts), reference["character_shares"]
        ),
    )
    word_distance = when(
        n_words >= max(rules.min_words_to_compare, 1),
        jensen_shannon_distance(
            _append_remaining_share(word_shares),
            _append_remaining_share(expected_shares),
        ),
    )
    df, distances = evaluate_once(df, array(character_distance, word_distance))

    is_repetitive = (
        100 * word_counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = _exceeds_divergence_limit(
        distances[0], rules.max_character_distance, char_counts, n_characters
    )
    is_word_outlier = _exceeds_divergence_limit(
        distances[1], rules.max_word_distance, word_counts["common"], n_words
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return with_results(
        df,
        n_words=n_words,
        word_chars=word_counts["word_chars"],
        n_symbols=length(regexp_replace(text, NOT_A_SYMBOL, "")).cast("long"),
        n_dup_lines=let(lines, _count_duplicates).cast("long"),
        n_repeat_words=word_counts["n_repeat_words"],
        base_failed=base_failed,
        kept=~(base_failed | is_char_outlier | is_word_outlier),
        character_distance=distances[0],
        word_distance=distances[1],
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p <= 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(F.abs(total(terms, "double")) / 2)


def _select_common_words(counts: DataFrame, coverage: float) -> DataFrame:
    """Select the most frequent words that make up ``coverage`` of each language, including ties.

    The cumulative sum runs over distinct counts, so no task has to sort an entire vocabulary.
    """
    recurring = counts.filter("n > 1")
    frequency_groups = recurring.groupBy("lang", "n").agg(
        (count("word") * col("n")).alias("mass")
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"))
    preceding_mass = F.sum("mass").over(frequency_window) - col("mass")
    flagged = frequency_groups.withColumn(
        "needed", preceding_mass < coverage * F.max("n").over(frequency_window)
    )
    cutoffs = flagged.filter("needed").groupBy("lang").agg(F.min("n").alias("n"))
    words = recurring.filter("word IS NOT NULL")
    words, cutoff = lookup_join(words, cutoffs, col("word"), lang=col("lang"))
    word_list = sort_array(collect_list(struct("word", "n"))).alias("covering")
    return words.filter(col("n") >= cutoff["n"]).groupBy("lang").agg(word_list)


def _build_hash_buckets(words: Column) -> Column:
    """Bucket the hashes of ``words`` for fast lookup, as Spark scans arrays and maps linearly."""

    def bucket_hashes(hashes: Column) -> Column:
        return transform(
            sequence(lit(0), lit(WORD_BUCKETS - 1)),
            lambda bucket: F.filter(
                hashes, lambda key: pmod(key, WORD_BUCKETS) == bucket
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), bucket_hashes)


def _exceeds_divergence_limit(
    distance: Column, limit: float, bins: Column, sample_size: Column
) -> Column:
    """Check whether the divergence exceeds ``limit`` squared plus twice the sampling error."""
    sampling_error = try_divide(size(bins), 8 * math.log(2) * sample_size)
    return coalesce(distance * distance > limit**2 + 2 * sampling_error, lit(False))


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class.

    Spaces and a-z are stripped first, which is cheap and leaves little for the Unicode patterns.
    """

    def strip_and_count(remaining: Column, patterns: tuple[str, ...]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: array_prepend(
                strip_and_count(stripped, patterns[1:]),
                length(remaining) - length(stripped),
            ),
        )

    def merge_counts(counts: Column) -> Column:
        n_spaces = length(text) - total(counts, "int")
        other_counts = F.slice(counts, 4, len(CHARACTER_CLASSES) - 1)
        return concat(array(counts[0] + counts[1], n_spaces + counts[2]), other_counts)

    patterns = ("[a-z]", *CHARACTER_CLASSES)
    return let(
        let(
            replace(text, lit(" ")),
            lambda remaining: strip_and_count(remaining, patterns),
        ),
        merge_counts,
    )


def _with_word_counts(
    df: DataFrame, text: Column, reference: Column, n_common: int
) -> tuple[DataFrame, Column]:
    """Add a struct column of word counts and return the DataFrame and that column.

    Each intermediate array gets its own column, so everything except the lambdas uses codegen.
    """
    df, words = evaluate_once(df, extract_words(text))
    df, word_chars = evaluate_once(df, length(concat_ws("", words)))
    df, hashes = evaluate_once(df, transform(words, lambda word: xxhash64(word)))

    # An n-gram's hash is the XOR of its word hashes, each shifted by its position.
    ngram_hashes, width = hashes, 1
    while width < REPEAT_WINDOW:
        n = greatest(size(ngram_hashes) - width, lit(0))
        halves = F.slice(ngram_hashes, 1, n), F.slice(ngram_hashes, width + 1, n)
        combined = zip_with(*halves, lambda a, b: a.bitwiseXOR(shiftleft(b, width)))
        df, ngram_hashes = evaluate_once(df, combined)
        width *= 2

    common_words = reference["common_words"]
    buckets = reference["pooled_words"]
    hashes_without_word = (
        array_remove(hashes, xxhash64(get(common_words, i))) for i in range(n_common)
    )
    histogram = array(
        *(size(hashes) - size(remaining) for remaining in hashes_without_word)
    ).cast("array<int>")
    histogram = F.slice(histogram, 1, greatest(size(common_words), lit(0)))
    pooled_hashes = F.filter(
        hashes, lambda key: array_contains(buckets[pmod(key, WORD_BUCKETS)], key)
    )
    counts = struct(
        size(hashes).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        _count_repeated_words(ngram_hashes).alias("n_repeat_words"),
        array_append(histogram, size(pooled_hashes)).alias("common"),
    )
    return evaluate_once(df, counts)


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, so this is O(n log n) even for very long texts.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["key"].isin(
                get(sorted_ngrams, i - 1)["key"], get(sorted_ngrams, i + 1)["key"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    indexed_ngrams = transform(
        ngram_hashes, lambda key, i: struct(key.alias("key"), i.alias("start"))
    )
    n_repeated = count_covered_positions(
        let(sort_array(indexed_ngrams), find_duplicate_starts), REPEAT_WINDOW
    )
    return when(_count_duplicates(ngram_hashes) > 0, n_repeated).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _normalise_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda values: transform(
            values, lambda n: try_divide(n, total(values, "double"))
        ),
    )


def _append_remaining_share(shares: Column) -> Column:
    return array_append(shares, greatest(1 - total(shares, "double"), lit(0.0)))
