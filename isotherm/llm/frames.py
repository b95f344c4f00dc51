"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from isotherm.operators.skew import NUM_SALTS
from isotherm.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum size of a broadcast table, measured as serialised JSON.
BROADCAST_BYTES = 16 << 20

_SCRATCH_PREFIX = f"_scratch_{uuid4().hex[:8]}_"
_scratch_counter = count()


def clean_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_digest() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents even with null or duplicate ids."""
    return xxhash64("doc_id", "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column, dtype: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(dtype), lambda acc, x: acc + x)


def count_covered_positions(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by windows of ``width`` beginning at ``starts``."""

    def compute_covered_lengths(sorted_starts: Column) -> Column:
        next_starts = F.slice(sorted_starts, 2, size(sorted_starts))
        return zip_with(
            sorted_starts,
            next_starts,
            lambda start, next_start: least(next_start - start, lit(width)),
        )

    return total(let(sort_array(starts), compute_covered_lengths))


def evaluate_once(df: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Store an expensive ``value`` in a scratch column so it is evaluated once per row.

    Catalyst inlines an expression into every filter and lambda that uses it, unless it considers
    the expression non-deterministic.
    """
    name = _next_scratch_name()
    return df.withColumn(name, when(spark_partition_id() >= 0, value)), col(name)


def with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Append ``results``, replacing any columns of the same name, and drop all scratch columns."""
    renames = {_next_scratch_name(): name for name in results}
    scratch_cols = [name for name in df.columns if name.startswith(_SCRATCH_PREFIX)]
    df = df.withColumns(
        {temp_name: results[name] for temp_name, name in renames.items()}
    )
    return df.drop(*scratch_cols, *results).withColumnsRenamed(renames)


def fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, **keys: Column
) -> tuple[DataFrame, Column]:
    """Left join ``lookup_df``, which must be unique on ``keys``, as a scratch struct column.

    The join is null-safe, and the struct is null for unmatched rows. Join keys are computed before
    the join, so text that is only used to derive a key is not shuffled.
    """
    struct_name = _next_scratch_name()
    key_cols = {key: _next_scratch_name() for key in keys}
    keyed_df = df.withColumns({key_cols[key]: value for key, value in keys.items()})
    conditions = [col(key_cols[key]).eqNullSafe(col(struct_name)[key]) for key in keys]
    return keyed_df.join(
        lookup_df.select(struct("*").alias(struct_name)), conditions, "left"
    ), col(struct_name)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, salt_by: Column | None = None, **keys: Column
) -> tuple[DataFrame, Column]:
    """Join like :func:`join_as_struct`, broadcasting ``lookup_df`` if its measured size allows.

    Pass ``salt_by`` if the join keys may be skewed. A table too large to broadcast is then also
    joined on a salt derived from that column, which spreads hot keys across many tasks.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_as_struct(df, broadcast(lookup_df), **keys)
    if salt_by is None:
        return join_as_struct(df, lookup_df, **keys)

    salted_keys = keys | {"salt": pmod(xxhash64(salt_by), lit(NUM_SALTS))}
    keys_df = df.select(
        *(value.alias(key) for key, value in salted_keys.items())
    ).distinct()
    keys_df, entry = join_as_struct(
        keys_df, lookup_df, **{key: col(key) for key in keys}
    )
    salted_lookup_df = keys_df.filter(entry.isNotNull()).select(
        "salt", entry.alias("entry")
    )
    return join_as_struct(df, salted_lookup_df.select("salt", "entry.*"), **salted_keys)


def _next_scratch_name() -> str:
    return f"{_SCRATCH_PREFIX}{next(_scratch_counter)}"
