"""Find the top collocations per language using best-first branch-and-bound search.

Splitting a phrase with count a into parts with counts l and r gives the Dice coefficient
2a / (l + r). The phrase's score is the minimum over all splits. A longer phrase with this prefix
occurs at most a times, and its suffix after the first word occurs at least as often as it does. So
if w is the count of the first word, 2a / (w + a) bounds the score of the phrase and its extensions.

All single words share the maximum bound, so the search starts from bigrams. Each iteration expands
the open phrases with the highest bounds in one pass over the corpus, which generates their children
and determines whether a longer phrase subsumes them. A language is complete when every open bound
is strictly below the lowest score in its result. The search state is kept in DataFrames throughout.
"""

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from loanflow.llm.batches import encode_utf8
from loanflow.llm.phrase_counts import (
    count_extensions,
    count_pairs,
    count_words,
    build_bloom_filter,
)
from loanflow.llm.shuffles import materialize
from loanflow.operators.frames import (
    derive_columns,
    aggregate_scalar,
    project_columns,
    salted_join,
    summarize,
)
from loanflow.operators.ordering import top_n_per_group
from loanflow.session import temporary_conf_defaults
from loanflow.sources.workspace import broadcast_if_small

PHRASE_KEY = ["lang", "phrase"]
WORD_COUNT_EXPR = "size(split(phrase, ' '))"
SCORE_SCALE = 1_000_000
# Widen the beam by this factor on each iteration, in case many phrases are subsumed.
BEAM_GROWTH_FACTOR = 4
RANKING_SALT_BUCKETS = 64
# Aggregating phrase counts fills the executor heap, so keep the off-heap Arrow buffers small.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def top_collocations(
    docs_df: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Return the `top` phrases of `text` per `lang` as lang, rank, phrase, a, l, r, n and score.

    Texts are processed in full, with ASCII letters lowercased. A phrase is 2 to `max_words`
    whitespace-separated words that occur `a` >= `min_count` times, including overlaps, and never
    cross one of `.,;:!?` or a line break. `score` is in millionths, rounded down. `l` and `r` are
    the counts for the first lowest-scoring split, and `n` is the language's total word count. A
    phrase is dropped if a longer phrase containing it has at least `subsumption_percent` of its
    count. Ties are broken by descending count, then by byte order.

    A null `lang` is treated as 'und' and a null text as empty. Duplicate rows are all counted, and
    other columns are ignored. Empty input and languages with no qualifying phrases produce no rows.
    """
    if top < 1 or min_count < 1 or max_words < 2:
        raise ValueError(
            "top and min_count must be at least 1, and max_words at least 2"
        )
    texts = docs_df.select(
        expr("binary(nvl(lang, 'und')) AS lang"), encode_utf8("text").alias("text")
    )
    is_frequent = col("a") >= min_count
    unigrams_df = _materialize_counts(count_words(texts))
    bigrams_df = _materialize_counts(
        count_pairs(texts, build_bloom_filter(unigrams_df.filter(is_frequent))).filter(
            is_frequent
        )
    )
    counts_df = unigrams_df.filter(is_frequent).union(bigrams_df)
    bigram_filter = build_bloom_filter(bigrams_df)
    nodes_df = materialize(_score_phrases(bigrams_df, counts_df, max_words))
    beam_width = BEAM_GROWTH_FACTOR * top

    while True:
        candidates_df = _prune_candidates(nodes_df, top, beam_width)
        if (frontier := candidates_df.filter("bound IS NOT NULL")).isEmpty():
            break
        extensions_df = _materialize_counts(
            _extensions(texts, frontier, bigram_filter).filter(is_frequent)
        )
        counts_df = counts_df.union(extensions_df)
        beam_width = BEAM_GROWTH_FACTOR * beam_width
        parents_df = project_columns(frontier, "lang", head="phrase")
        children_df = derive_columns(
            extensions_df, head=_phrase_prefix(f"{WORD_COUNT_EXPR} - 1")
        ).join(parents_df, ["lang", "head"], "semi")
        nodes_df = materialize(
            nodes_df.join(frontier, PHRASE_KEY, "anti")
            .unionByName(
                _drop_subsumed_phrases(frontier, extensions_df, subsumption_percent)
            )
            .unionByName(_score_phrases(children_df, counts_df.distinct(), max_words))
        )

    totals_df = broadcast_if_small(
        materialize(summarize(unigrams_df, ["lang"], n="sum(a)"))
    )
    ranked_df = _rank_by_language(candidates_df, top).join(totals_df, "lang")
    return project_columns(
        ranked_df,
        "lang",
        "bigint(place) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def dice_coefficient(joint: str, left: str, right: str) -> str:
    """Return SQL for the Dice coefficient in integer millionths, exact for counts of any size."""
    joint, left = (f"CAST({count} AS decimal(19,0))" for count in (joint, left))
    return f"({2 * SCORE_SCALE} * {joint} DIV ({left} + {right}))"


def _materialize_counts(counts_df: DataFrame) -> DataFrame:
    with temporary_conf_defaults(counts_df.sparkSession, SMALL_BATCH_CONF):
        return materialize(counts_df)


def _phrase_prefix(words: str) -> str:
    return f"substring_index(phrase, ' ', {words})"


def _phrase_suffix(words: str) -> str:
    return f"substring_index(phrase, ' ', -({words}))"


def _score_phrases(
    phrases_df: DataFrame, counts_df: DataFrame, max_words: int
) -> DataFrame:
    """Score phrases as search nodes. A node is open if `bound` is set and final if it is null.

    Common words appear in many phrases and skew the join key, so the part lookup is salted.
    """
    splits_df = derive_columns(
        project_columns(phrases_df, *PHRASE_KEY, "a"),
        cut=f"explode(sequence(1, {WORD_COUNT_EXPR} - 1))",
    )
    parts_expr = f"stack(2, true, {_phrase_prefix('cut')}, false, {_phrase_suffix(f'{WORD_COUNT_EXPR} - cut')}) AS (leads, part)"
    parts_df = derive_columns(
        project_columns(splits_df, "*", parts_expr), part="struct(lang, part AS phrase)"
    )
    lookup_df = project_columns(counts_df, part="struct(lang, phrase)", f="a")
    splits_df = summarize(
        salted_join(parts_df, lookup_df, "part", "inner", ["phrase"]),
        [*PHRASE_KEY, "a", "cut"],
        l="max(f) FILTER (WHERE leads)",
        r="max(f) FILTER (WHERE NOT leads)",
    )
    nodes_df = summarize(
        splits_df,
        [*PHRASE_KEY, "a"],
        weakest=f"min(struct({dice_coefficient('a', 'l', 'r')} AS score, cut, l, r))",
        bound=f"if(max(cut) + 1 < {max_words}, {dice_coefficient('a', 'max(l)', 'a')}, NULL)",
    )
    return project_columns(
        nodes_df, *PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score", "bound"
    )


def _prune_candidates(nodes_df: DataFrame, top: int, beam_width: int) -> DataFrame:
    """Keep nodes that can reach both the `top`th final score and the `beam_width`th overall score.

    The first threshold prunes permanently. The second only defers nodes and cannot end the search
    early: if no open bound reached it, `beam_width` final scores would, making the first threshold
    at least as high. Thresholds are computed from a histogram, so each language's window partition
    has at most one row per possible score.
    """
    histogram_df = summarize(
        nodes_df, ["lang", "score"], n="count(*)", final="count_if(bound IS NULL)"
    )
    window = "OVER (PARTITION BY lang ORDER BY score DESC)"
    cumulative_df = derive_columns(
        histogram_df,
        enough=f"sum(final) {window} >= {top} OR sum(n) {window} >= {beam_width}",
    )
    thresholds_df = summarize(
        cumulative_df, ["lang"], level="max(if(enough, score, 0))"
    )
    joined_df = nodes_df.join(broadcast_if_small(materialize(thresholds_df)), "lang")
    return joined_df.filter("coalesce(bound, score) >= level").drop("level")


def _extensions(texts: DataFrame, frontier: DataFrame, links: Broadcast) -> DataFrame:
    """Count extensions of the frontier phrases and of their suffixes (the children's right parts)."""
    suffixes_df = derive_columns(
        frontier, kept=f"explode(sequence(2, {WORD_COUNT_EXPR}))"
    )
    suffix_filter = build_bloom_filter(
        derive_columns(suffixes_df, phrase=_phrase_suffix("kept"))
    )
    return count_extensions(
        texts,
        suffix_filter,
        links,
        aggregate_scalar(frontier, f"max({WORD_COUNT_EXPR})") + 1,
    )


def _drop_subsumed_phrases(
    frontier: DataFrame, extensions_df: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop expanded nodes that are subsumed by a longer phrase and mark the rest as final.

    Checking one-word extensions is sufficient: if any longer phrase meets the threshold, so does
    the one-word extension it contains.
    """
    subphrases_expr = f"explode(array({_phrase_prefix(f'{WORD_COUNT_EXPR} - 1')}, {_phrase_suffix(f'{WORD_COUNT_EXPR} - 1')}))"
    max_counts_df = summarize(
        derive_columns(extensions_df, phrase=subphrases_expr),
        PHRASE_KEY,
        rival="max(a)",
    )
    subsumed_expr = f"100BD * rival >= {subsumption_percent}BD * a"
    retained_df = frontier.join(max_counts_df, PHRASE_KEY, "left").filter(
        f"({subsumed_expr}) IS NOT TRUE"
    )
    return derive_columns(retained_df.drop("rival"), bound="bigint(NULL)")


def _rank_by_language(nodes_df: DataFrame, top: int) -> DataFrame:
    """Return the `top` nodes per language, ranked in `place`. A salted first pass avoids skew."""
    order = [desc("score"), desc("a"), "phrase"]
    salted_df = derive_columns(
        nodes_df, heat=f"pmod(xxhash64(phrase), {RANKING_SALT_BUCKETS})"
    )
    return top_n_per_group(
        top_n_per_group(salted_df, ["lang", "heat"], order, top), ["lang"], order, top
    )
