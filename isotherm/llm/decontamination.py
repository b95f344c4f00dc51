"""Finding benchmark items in documents, even with other numbers, names and units.

Both sides are reduced to *templates*, in which those three kinds of token are typed *slots*, and
case and punctuation are gone. A name or number of several words fills one slot, so "Tom has 5" and
"Mary Ann has twenty-five" have the same template. Windows of the templates are joined by hash.
Windows that lie at the same offset between a document and an item form an *alignment*, whose slots
are then checked.

Everything here is built-in SQL. Only the windows that hit are shuffled with their slots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from isotherm.llm.frames import (
    count_covered_positions,
    let,
    lookup_join,
    evaluate_once,
    row_digest,
    clean_text,
    with_results,
)
from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import salted_join
from isotherm.sources.storage import materialize

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Names and abbreviations of common units (length, mass, volume, time, currency, etc.).
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeters centimetres kilometers kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen
    percent degree degrees mph watt watts volt volts
""".split()

LETTER = r"[\p{L}\p{M}]"
CAPITALISED_START = r"\p{Lu}\p{Ll}"

# A number in digits or words. It extends to the next number word if that is a scale word, or if
# the preceding word is a scale or tens word.
SCALE_WORD = "hundred|thousand|million|billion"
SPELLED_NUMBER = f"(?i:{'|'.join(NUMBER_WORDS)})(?!{LETTER})"
NUMBER_CONTINUATION = f"(?= {SPELLED_NUMBER})(?i:(?= (?:{SCALE_WORD}))|(?<=ty|{SCALE_WORD})) {SPELLED_NUMBER}"
NUMERAL = f"(?:[0-9]++(?:[.,/:][0-9]++)*+|{SPELLED_NUMBER})(?:{NUMBER_CONTINUATION})*+"

# Up to four consecutive capitalised words form one name, identified by its last word, even if the
# first word only starts a sentence. Longer runs are treated as titles and tokenised word by word.
LEADING_NAME = f"{CAPITALISED_START}{LETTER}*+ (?={CAPITALISED_START})"
FORENAMES = f"(?={LEADING_NAME})(?<!{CAPITALISED_START}{LETTER}{{0,30}} )(?:{LEADING_NAME}){{1,3}}+(?!{LEADING_NAME})"

TOKEN = f"(?={LETTER}|[0-9])(?:{FORENAMES})?+({NUMERAL}|{LETTER}++)"
TOKEN_SEPARATOR = r"[^\p{L}\p{M}0-9]+"

# Maximum number of 64-bit window keys to broadcast. Larger benchmarks use a shuffle join.
MAX_BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching documents against benchmark items.

    An alignment is a leak if it covers at least ``min_tokens`` tokens or ``min_share`` of its item.

    Equal numbers in an item are often unrelated quantities, so by default they may be replaced
    independently. ``bind_numbers`` requires consistent replacement, which is always required for
    names and units.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    bind_numbers: bool = False


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, their maximum ``coverage`` and ``leak`` type.

    ``benchmark`` must have ``item_id`` and ``text``. A leak is ``verbatim`` if the windows with
    unchanged slots meet the threshold on their own. Otherwise it is ``reparameterised``, which
    requires consistent slots: each item value has one replacement, and distinct names stay distinct.

    Items shorter than a window must match in full with unchanged slots, because such short
    templates also match unrelated sentences. A one-word item therefore flags every text containing
    that word.

    Documents and items with no tokens, including null and empty texts, never match. Rows with null
    or duplicate ids are checked on their own text. An item with a null id still flags documents but
    is omitted from ``item_ids``. An empty benchmark flags nothing, and empty ``docs`` produce an
    empty result.
    """
    index_df = materialize(_build_benchmark_index(benchmark, config.window))
    widths = sorted(index_df.agg(collect_set("width")).first()[0]) or [config.window]
    matches_df = _find_matching_windows(
        docs, materialize(index_df.select("key").distinct()), config.window, widths
    )
    matches_df = materialize(
        matches_df.selectExpr(
            "key", "doc_id", "row", "at AS found_at", "values AS found"
        )
    )

    leaks_df = _find_leaks(salted_join(matches_df, index_df, ["key"]), config)
    findings_df = aggregate(
        leaks_df,
        ["doc_id", "row"],
        "sort_array(collect_set(item_id)) AS item_ids",
        "max(coverage) AS coverage",
        "IF(any(verbatim), 'verbatim', 'reparameterised') AS leak",
    )
    joined_df, finding = lookup_join(
        docs, findings_df, doc_id=col("doc_id"), row=row_digest()
    )
    return with_results(
        joined_df,
        contaminated=finding.isNotNull(),
        item_ids=coalesce(finding["item_ids"], array()),
        coverage=coalesce(finding["coverage"], lit(0.0)),
        leak=finding["leak"],
    )


def _find_matching_windows(
    docs: DataFrame, keys: DataFrame, window: int, widths: list[int]
) -> DataFrame:
    """Return the windows of ``docs``, for each of the ``widths``, whose key is in ``keys``.

    If there are too many keys to broadcast, only each window's key and position are shuffled. The
    few matching windows are then rebuilt from their source texts.
    """
    texts_df = docs.select(
        "doc_id", row_digest().alias("row"), clean_text().alias("text")
    )
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    windows_df = _build_windows(
        _with_tokens(texts_df).withColumn("width", width), window
    )
    if keys.count() <= MAX_BROADCAST_KEYS:
        return windows_df.join(broadcast(keys), "key", "left_semi")

    positions_df = salted_join(
        materialize(windows_df.select("key", "row", "at")), keys, ["key"]
    )
    starts_df = aggregate(positions_df, ["row"], "collect_set(at) AS starts")
    texts_df, match = lookup_join(texts_df, starts_df, row=col("row"))
    texts_df = with_results(texts_df.filter(match.isNotNull()), starts=match["starts"])
    return _build_windows(
        _with_tokens(texts_df).withColumn("width", width), window, "starts"
    )


def _with_tokens(texts_df: DataFrame) -> DataFrame:
    texts_df, tokens = evaluate_once(texts_df, _tokenise(col("text")))
    return with_results(texts_df, tokens=tokens).drop("text")


def _tokenise(text: Column) -> Column:
    """Tokenise ``text`` into arrays of case-insensitive hashes (``values``) and their ``kinds``."""

    def classify_token(token: Column, upper_token: Column) -> Column:
        return (
            when(
                (token < "A") | upper_token.isin(*map(str.upper, NUMBER_WORDS)), NUMBER
            )
            .when(token.contains(" "), NUMBER)
            .when(upper_token.isin(*map(str.upper, UNIT_WORDS)), UNIT)
            .when(token.between("a", "zz"), LITERAL)
            .when(token.rlike(f"^{CAPITALISED_START}"), NAME)
            .otherwise(LITERAL)
        )

    def encode_tokens(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: upper(token)),
            lambda upper_tokens: struct(
                transform(upper_tokens, lambda token: xxhash64(token)).alias("values"),
                zip_with(tokens, upper_tokens, classify_token).alias("kinds"),
            ),
        )

    unhyphenated = replace(text, lit("-"), lit(" "))
    return let(regexp_extract_all(unhyphenated, lit(TOKEN), 1), encode_tokens)


def _build_windows(
    texts_df: DataFrame, window: int, starts: str | None = None
) -> DataFrame:
    """Explode texts into windows with a position ``at``, ``values``, ``kinds`` and a join ``key``.

    A window that is mostly slots would match any table of numbers, so its key hashes the values
    instead of the template. The same applies when the ``width`` column is less than ``window``.
    ``starts`` optionally names a column of positions to restrict the windows to.
    """
    subscripts = [f"[at + {offset}]" for offset in range(window)]
    slot_count = " + ".join(
        f"sign(tokens.kinds{subscript})" for subscript in subscripts
    )
    values = ", ".join(f"tokens.values{subscript}" for subscript in subscripts)
    template = ", ".join(
        f"IF(tokens.kinds{subscript} = {LITERAL}, tokens.values{subscript}, tokens.kinds{subscript})"
        for subscript in subscripts
    )
    join_key = f"IF(4 * ({slot_count}) > 3 * {window}, xxhash64({values}), xxhash64({template}))"
    max_start = "size(tokens.values) - width"
    starts = (
        f"filter({starts}, start -> start <= {max_start})"
        if starts
        else f"sequence(0, {max_start})"
    )
    eligible_df = texts_df.filter("size(tokens.values) >= width")
    return eligible_df.selectExpr("*", f"explode({starts}) AS at").selectExpr(
        "* EXCEPT (tokens)",
        f"IF(width < {window}, xxhash64(slice(tokens.values, at + 1, width)), {join_key}) AS key",
        "slice(tokens.values, at + 1, width) AS values",
        "slice(tokens.kinds, at + 1, width) AS kinds",
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item's original text and its formatting variants (``spelling``).

    Names cannot be detected in a single-case copy. A ``respaced`` copy merges or splits the words
    in a slot, so its slots cannot be checked for consistency and must be unchanged.
    """
    text = clean_text()
    respaced = (
        regexp_replace(text, TOKEN_SEPARATOR, " "),
        regexp_replace(text, "[ -]", "\n"),
    )
    variants = posexplode(array(text, lower(text), *respaced)).alias("number", "text")
    items_df = _with_tokens(benchmark.select("item_id", variants))
    items_df = aggregate(items_df, ["item_id", "tokens"], "min(number) > 1 AS respaced")
    items_df = items_df.withColumn("spelling", xxhash64("tokens"))
    items_df = items_df.withColumn("length", size("tokens.values")).filter("length > 0")
    return _build_windows(
        items_df.withColumn("width", least("length", lit(window))), window
    )


def _find_leaks(matches_df: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return the alignments that are leaks. Aggregation state per group is bounded by item length."""
    bound_kinds = (NUMBER, NAME, UNIT) if config.bind_numbers else (NAME, UNIT)
    slots = (
        f"filter(arrays_zip(kinds, values, found), slot -> slot.kinds IN {bound_kinds})"
    )
    alignments_df = aggregate(
        matches_df,
        [
            "doc_id",
            "row",
            "item_id",
            "spelling",
            "respaced",
            "length",
            "found_at - at AS shift",
        ],
        "collect_set(at) AS matched",
        "collect_set(IF(found = values, at, NULL)) AS unchanged",
        f"array_distinct(flatten(collect_set({slots}))) AS bindings",
    )

    def count_covered_tokens(starts: str) -> Column:
        return least(count_covered_positions(col(starts), config.window), "length")

    def meets_threshold(starts: str) -> Column:
        threshold = least(lit(config.min_tokens), config.min_share * col("length"))
        return count_covered_tokens(starts) >= threshold

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_bindings = F.filter("bindings", lambda slot: slot["kinds"] == NAME)
    is_consistent = all_distinct(col("bindings.values")) & all_distinct(
        name_bindings["found"]
    )
    is_reparameterised = meets_threshold("matched") & is_consistent & ~col("respaced")
    return alignments_df.filter(
        meets_threshold("unchanged") | is_reparameterised
    ).select(
        "doc_id",
        "row",
        "item_id",
        meets_threshold("unchanged").alias("verbatim"),
        (count_covered_tokens("matched") / col("length")).alias("coverage"),
    )
