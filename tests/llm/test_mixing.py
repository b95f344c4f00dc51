import random
from collections import Counter

import pytest

from isotherm.llm.mixing import MixConfig, mix_sources, allocate_sainte_lague
from isotherm.llm.queries import read_table, source_mix
from tests.llm import corpora
from tests.llm.corpora import documents, generate_prose, table, normalize_rows, words

SMALL_RECIPE = MixConfig(block_words=16, shard_blocks=40)


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(result, rows, block_words):
    (sizes, targets), sampled = compute_expected_targets(rows), Counter()
    expected_sizes = normalize_rows((row[0], len(words(row[1]))) for row in rows)
    assert normalize_rows((row.doc_id, row.size) for row in result) == expected_sizes
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 2 * block_words
        for source, target in targets.items()
    )


def make_skewed_rows():
    """Build a dominant source, two too small for their weights, and names that UTF-16 misorders."""
    sources = ["b"] * 40 + [
        *"accc",
        "\N{THERMOMETER}",
        "\N{HALFWIDTH WHITE CIRCLE}",
        None,
    ]
    return [
        (n, generate_prose(n, 30 + 7 * n), "en", source)
        for n, source in enumerate(sources)
    ]


def test_query_meets_source_targets(spark, sources):
    rows = read_table(spark, sources["medium"], "documents").drop("n_chars").collect()
    assert_meets_targets(
        source_mix(spark, sources["medium"]).collect(), rows, MixConfig().block_words
    )


@pytest.mark.parametrize("seed", range(6))
def test_sainte_lague_matches_sequential_allocation(spark, seed):
    rng = random.Random(seed)
    votes = [rng.choice([0.0, 0.4, 1.5, 2.5, rng.uniform(0, 300)]) for _ in range(25)]
    capacities = [
        int(share) + rng.choice([1, 1, 2, 500][: 2 + seed]) for share in votes
    ]
    seats = [0] * len(votes)
    for _ in range(int(sum(votes) + 0.5)):
        below_capacity = (n for n in range(len(votes)) if seats[n] < capacities[n])
        seats[max(below_capacity, key=lambda n: votes[n] / (2 * seats[n] + 1))] += 1

    rows = list(zip(range(25), votes, capacities))
    parties_df = table(spark, rows, "number int, votes double, capacity long")
    assert [
        row.seats for row in sorted(allocate_sainte_lague(parties_df).collect())
    ] == seats


def test_blocks_have_equal_size_and_fill_shard_quotas(spark):
    rows = make_skewed_rows()
    mixture = mix_sources(table(spark, rows), (5, 2, 1), SMALL_RECIPE)
    assert_meets_targets(mixture.documents.collect(), rows, SMALL_RECIPE.block_words)

    block_sizes, usage = Counter(), Counter()
    for passage in mixture.passages().collect():
        positions = range(passage.start, passage.start + passage.n_words)
        assert (
            passage.text.split()
            == words(rows[passage.doc_id][1])[positions.start : positions.stop]
        )
        block_sizes[passage.shard, passage.source, passage.seat] += passage.n_words
        usage.update((passage.doc_id, position) for position in positions)
    assert set(block_sizes.values()) == {SMALL_RECIPE.block_words}
    quotas = {(row.shard, row.source): row.quota for row in mixture.quotas.collect()}
    assert Counter(key[:2] for key in block_sizes) == quotas

    shards = {shard for shard, _ in quotas}
    for source in {row[3] for row in rows}:
        shard_quotas = [quotas.get((shard, source), 0) for shard in shards]
        counts = [
            usage[r[0], i]
            for r in rows
            if r[3] == source
            for i in range(len(words(r[1])))
        ]
        assert max(shard_quotas) - min(shard_quotas) <= 1 < len(shards)
        assert max(counts) - min(counts) <= 1 and max(counts) <= 3


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(docs_df, seed):
        mixed_df = mix_sources(docs_df, (5, 2, 1), MixConfig(16, seed=seed)).documents
        return sorted(mixed_df.select("doc_id", "pieces").collect())

    docs_df = table(spark, make_skewed_rows())
    assert (
        collect_pieces(docs_df, 0)
        == collect_pieces(docs_df.repartition(7), 0)
        != collect_pieces(docs_df, 1)
    )


def test_weights_by_source_name(spark):
    rows = [
        (n, generate_prose(n, 160), "en", source)
        for n, source in enumerate(["a", "b", None])
    ]
    mixed_df = mix_sources(
        table(spark, rows), {"a": 1, None: 2, "absent": 9}, SMALL_RECIPE
    ).documents
    assert corpora.collect_by_doc_id(mixed_df, "taken") == [160, 0, 320]
    with pytest.raises(ValueError, match="weights"):
        mix_sources(table(spark, rows), {"a": 0})


def test_handles_edge_case_rows(spark):
    mixture = mix_sources(
        corpora.make_edge_case_documents(spark), (5, 2, 1), SMALL_RECIPE
    )
    result = mixture.documents.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
    assert_meets_targets(
        result.collect(), corpora.make_edge_case_rows(), SMALL_RECIPE.block_words
    )
    corpora.assert_native_plan(mixture.passages())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mixture = mix_sources(documents(spark, texts), (5, 2, 1))
    assert mixture.documents.select("target", "taken").collect() == [(0, 0)] * len(
        texts
    )
    assert mixture.quotas.collect() == mixture.passages().collect() == []
