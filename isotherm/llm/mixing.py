"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks.

A source's documents are laid end to end in a seeded order, once for each allowed pass. This *tape*
is cut into blocks of equal length. The places in the mix, or *seats*, are apportioned to sources by
highest quotients and spread over shards, and a seeded permutation picks the block for each seat.

Everything here is built-in SQL. Documents are shuffled once, each source over many lanes. Only the
table with one row per source is ordered as a whole.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from isotherm.llm.frames import (
    let,
    lookup_join,
    evaluate_once,
    row_digest,
    total,
    clean_text,
    with_results,
    extract_words,
)
from isotherm.sources.storage import materialize

NUM_LANES = 4096

# Primes whose product exceeds 2^63, so that one of them is coprime to any number of blocks.
STRIDES = (2_750_159, 3_497_861, 4_256_233)


@dataclass(frozen=True)
class MixConfig:
    """The words in a block, the blocks in a shard, and how often a word may be taken."""

    block_words: int = 128
    shard_blocks: int = 65_536
    max_passes: int = 3
    seed: int = 0

    def __post_init__(self):
        if min(self.block_words, self.shard_blocks, self.max_passes) < 1:
            raise ValueError(
                "block_words, shard_blocks and max_passes must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """A mix: the ``quotas`` of blocks per ``shard`` and ``source``, and the ``documents``.

    Each document has its ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken`` from it, and these as ``pieces`` with ``shard``, ``seat``, ``start`` and ``n_words``.
    """

    quotas: DataFrame
    documents: DataFrame

    def passages(self) -> DataFrame:
        """The mix itself, a row per piece. The pieces of one source and seat make up one block."""
        taken = self.documents.select(
            "source", "doc_id", extract_words(clean_text()).alias("words"), "pieces"
        )
        pieces = taken.select("source", "doc_id", "words", inline("pieces"))
        text = "array_join(slice(words, int(start) + 1, int(n_words)), ' ') AS text"
        return pieces.selectExpr(
            "shard", "source", "seat", "doc_id", "start", "n_words", text
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    recipe: MixConfig = MixConfig(),
) -> Mixture:
    """Mix ``docs`` into as many words as they hold, shared among sources by ``weights``.

    ``weights`` are given by source, where unnamed sources weigh nothing, or as a pattern that
    repeats over the sources in code point order. A source's target stops at ``max_passes`` times
    its size, and the excess is shared among the others by weight.

    A null source is a source of its own, ordered last. Null and empty texts have size 0 and give
    nothing. Every row is a document, whether its id is null or repeated. Equal quotients go to the
    earlier source. An empty table gives an empty mix. The result does not depend on partitioning.
    """
    order = xxhash64(row_digest(), lit(recipe.seed))
    measures = struct(
        F.size(extract_words(clean_text())).cast("long").alias("size"),
        order.alias("order"),
        pmod(order, lit(NUM_LANES)).alias("lane"),
    )
    rows, own = evaluate_once(docs, measures)
    lanes = rows.groupBy("source", own["lane"].alias("lane")).agg(
        F.sum(own["size"]).alias("words")
    )
    lanes = materialize(lanes)
    sizes = lanes.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        _build_sampling_plan(
            _compute_targets(sizes, weights, recipe.max_passes), recipe
        )
    )

    earlier_lanes = (
        "sum(words) OVER (PARTITION BY source ORDER BY lane) - words AS start"
    )
    lanes = lanes.selectExpr("source AS name", "lane", earlier_lanes)
    lanes = lanes.join(sources, expr("name <=> source")).select(
        "number", "lane", "start"
    )
    rows, source = lookup_join(rows, sources, own["order"], source=col("source"))
    rows, lane = lookup_join(rows, lanes, number=source["number"], lane=own["lane"])
    in_lane = Window.partitionBy(source["number"], own["lane"]).orderBy(
        own["order"], own["size"]
    )
    before = F.sum(own["size"]).over(in_lane.rowsBetween(Window.unboundedPreceding, -1))
    rows, offset = evaluate_once(rows, lane["start"] + coalesce(before, lit(0)))
    rows, pieces = evaluate_once(
        rows, _select_document_segments(offset, own["size"], source, recipe)
    )
    documents = with_results(
        rows,
        size=own["size"],
        source_size=source["source_size"],
        target=source["target"],
        taken=total(pieces["n_words"]),
        pieces=pieces,
    )
    return Mixture(_compute_shard_quotas(sources), documents)


def allocate_sainte_lague(parties: DataFrame) -> DataFrame:
    """Add ``seats`` to ``parties``, which have a ``number``, ``votes`` and a ``capacity``.

    There are as many seats as votes, rounded, and no party has more votes than capacity. Each seat
    goes to the party with room that has the highest quotient ``votes / (2 * seats + 1)``. Rounding
    moves each party by half a seat at most, which brackets the last winning quotient. So only the
    few quotients per party within that bracket are ranked, however many seats there are.
    """
    bounds = parties.selectExpr(
        "*", "count(*) OVER () + 1 AS slack", "sum(votes) OVER () AS house"
    )
    roomy = "sum(IF(capacity - votes >= slack, votes, 0)) OVER ()"
    bounds = bounds.selectExpr(
        "*",
        "greatest(0, floor(votes * (1 - try_divide(slack, house)))) AS sure",
        f"least(capacity, ceil(votes + slack * least(1, try_divide(votes, {roomy})))) AS most",
    )
    contested = bounds.selectExpr("*", "round(house) - sum(sure) OVER () AS open")
    contested = contested.filter("most > sure AND votes > 0").selectExpr(
        "number", "votes", "open", "explode(sequence(sure, most - 1)) AS seat"
    )
    rank = "row_number() OVER (ORDER BY votes / (2 * seat + 1) DESC, number) <= open AS wins"
    won = contested.selectExpr("number", rank).filter("wins").groupBy("number").count()
    seats = (col("sure") + coalesce("count", lit(0))).alias("seats")
    return bounds.join(won, "number", "left").select(*parties.columns, seats)


def _compute_targets(
    sizes: DataFrame, weights: Mapping | Sequence, max_passes: int
) -> DataFrame:
    """Fill the sources like vessels: one level per unit of weight, each up to its ``limit``."""
    if isinstance(weights, Mapping):
        position = lit(0)
        for number, name in enumerate(weights, 1):
            position += col("source").eqNullSafe(name).cast("int") * number
        values = [0, *weights.values()]
    else:
        values, position = list(weights), col("number") % len(weights)
    if not any(values) or min(values) < 0:
        raise ValueError("weights must not be negative, and one must be positive")

    numbered = sizes.selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS number",
        f"source_size * {max_passes} AS limit",
    ).withColumn("weight", lit([float(value) for value in values])[position])
    # Supposing that just the sources before this one are full never overstates the level, and for
    # one of the sources the supposition is true.
    order = "ORDER BY try_divide(limit, weight) NULLS LAST, number ROWS BETWEEN"
    full = f"sum(limit) OVER ({order} UNBOUNDED PRECEDING AND CURRENT ROW) - limit"
    sharing = f"sum(weight) OVER ({order} UNBOUNDED PRECEDING AND CURRENT ROW) - weight"
    level = f"try_divide(sum(source_size) OVER () - ({full}), sum(weight) OVER () - ({sharing}))"
    return numbered.selectExpr("*", f"IF(weight > 0, {level}, 0) AS level").selectExpr(
        "source",
        "number",
        "source_size",
        "least(limit, weight * max(level) OVER ()) AS target",
    )


def _build_sampling_plan(targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each source's seats, and which blocks fill them.

    The first ``whole`` blocks, which are its whole passes, are all taken. The other seats are drawn
    from the ``pool`` of the next pass, so no word is taken twice before all are taken once.
    """
    block = recipe.block_words
    parties = targets.selectExpr(
        "*", f"source_size * {recipe.max_passes} div {block} AS capacity"
    )
    seated = allocate_sainte_lague(
        parties.selectExpr("*", f"least(target / {block}, capacity) AS votes")
    )
    passes = f"(seats * {block} div greatest(source_size, 1))"
    stride = f"filter(array{STRIDES}, prime -> pool % prime != 0)[0] % pool"
    return (
        seated.selectExpr(
            *targets.columns,
            "seats",
            f"ceil(sum(seats) OVER () / {recipe.shard_blocks}) AS shards",
            f"({passes} * source_size + {block - 1}) div {block} AS whole",
            f"({passes} + 1) * source_size div {block} AS reach",
        )
        .selectExpr("* EXCEPT (reach)", "greatest(reach - whole, 1) AS pool")
        .selectExpr(
            "*",
            f"{stride} AS stride",
            f"pmod(xxhash64(source, {recipe.seed}), pool) AS shift",
        )
    )


def _compute_shard_quotas(sources: DataFrame) -> DataFrame:
    """Count the seats that :func:`_shard` puts into each shard, without listing them."""
    shards = sources.filter("seats > 0").selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    )
    up_to = "(2 * seats * {} + shards - 1) div (2 * shards)"
    quota = f"{up_to.format('(shard + 1)')} - {up_to.format('shard')} AS quota"
    return shards.selectExpr("shard", "source", quota).filter("quota > 0")


def _assign_shard(seat: Column, source: Column) -> Column:
    """Shards take seats in order of falling quotient, so each has the proportions of the whole."""
    return _integer_divide((2 * seat + 1) * source["shards"], 2 * source["seats"])


def _select_document_segments(
    offset: Column, size: Column, source: Column, recipe: MixConfig
) -> Column:
    """The parts of a document that lie in chosen blocks. It begins at ``offset`` in each pass."""
    width = lit(recipe.block_words)
    whole = source["whole"]

    def seat_of(block: Column) -> Column:
        drawn = (
            whole
            + ((block - whole) * source["stride"] + source["shift"]) % source["pool"]
        )
        return when(block < whole, block).when(block < whole + source["pool"], drawn)

    def in_pass(start: Column) -> Column:
        def piece(block: Column) -> Column:
            first = greatest(block * width, start)
            return struct(
                _assign_shard(seat_of(block), source).alias("shard"),
                seat_of(block).alias("seat"),
                (first - start).alias("start"),
                (least((block + 1) * width, start + size) - first).alias("n_words"),
            )

        blocks = sequence(
            _integer_divide(start, width), _integer_divide(start + size - 1, width)
        )
        chosen = F.filter(
            blocks, lambda block: (size > 0) & (seat_of(block) < source["seats"])
        )
        return transform(chosen, piece)

    starts = (
        offset + number * source["source_size"] for number in range(recipe.max_passes)
    )
    return concat(*(let(start, in_pass) for start in starts))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
