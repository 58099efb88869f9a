"""Detect license text in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template positions with the same n-gram. Each hit votes
for its diagonal, defined as document position minus template position. An exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts later hits to an adjacent one. A diagonal with a local maximum
of votes is therefore merged with its neighbours into a band, and the span that the band covers is verified by its
edit distance to the template. Band size is bounded by the template, even for highly repetitive documents.

Only hits are shuffled. Each hit includes the words up to the farthest possible position of the next hit in its
band, which avoids joining back to the document text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.license_texts import TEMPLATES, Template
from trackloom.operators.evaluation import with_columns_evaluated_once
from trackloom.session import create_small_dataframe

# A word is a sequence of a-z, digits and non-ASCII characters. Ranges are tested in order, most common first.
WORD = "[a-z0-9\x80-\U0010ffff]+"
GRAM_WORDS = 3
BROADCAST_CHARACTERS = 4_000_000

_WORD_IN_ANY_CASE = "[a-zA-Z0-9\x80-\U0010ffff]+"
_TEMPLATE_SCHEMA = (
    "template int, label string, words array<string>, min_score double, slack int"
)


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_IN_ANY_CASE)).cast(
        "bigint"
    )


def license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per verified match: `(doc_id, template, label, first_word, last_word, votes, score, words)`.

    `template` is the index into `templates`. Word positions are zero-based and matching ignores ASCII case. `words`
    is the full span from the first hit to the last, and `score` is 1 minus its normalized character edit distance.
    Templates totalling up to `BROADCAST_CHARACTERS` are broadcast together. Larger sets take multiple passes.

    Null and empty texts produce no spans, and long texts are never truncated. Rows with the same id, including null,
    are treated as one document, so duplicate rows do not produce duplicate spans. Other columns are ignored.
    """
    end_offsets = accumulate(len(template.text) for template in templates)
    grouped_rows = groupby(
        zip(end_offsets, _template_rows(templates), strict=True),
        lambda pair: pair[0] // BROADCAST_CHARACTERS,
    )
    batches = [[row for _, row in batch] for _, batch in grouped_rows] or [[]]
    template_dfs = (
        create_small_dataframe(docs.sparkSession, batch, _TEMPLATE_SCHEMA)
        for batch in batches
    )
    return reduce(
        DataFrame.union,
        (_match_templates(docs, template_df) for template_df in template_dfs),
    )


def _match_templates(docs: DataFrame, template_df: DataFrame) -> DataFrame:
    next_word_sql = f"get(words, place + {GRAM_WORDS})"
    template_ngrams = _hash_ngrams(
        template_df, "template", "slack", "words"
    ).selectExpr(
        "gram",
        "template",
        "slack",
        "place AS template_place",
        f"{next_word_sql} AS next_word",
        # Diagonals in the same band differ by at most 2 * slack.
        "size(words) - place + 2 * slack AS reach",
    )
    lowercase_text = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    # Project through a generator so that an expensive id expression is evaluated once rather than for every hit.
    doc_words = F.struct(
        "doc_id", F.regexp_extract_all(lowercase_text, F.lit(WORD), 0).alias("words")
    )
    hits = _hash_ngrams(
        docs.select(F.inline(F.array(doc_words))), "doc_id", "words"
    ).join(F.broadcast(template_ngrams), "gram")

    # If the next word also matches the template, the next hit is one word away on the same diagonal.
    slice_length_sql = f"if({next_word_sql} = next_word, {GRAM_WORDS}, reach)"
    # Slice before aggregating to avoid copying the document's full word array for every hit.
    hits = with_columns_evaluated_once(
        hits,
        hit=F.expr(
            f"struct(place, slice(words, place + 1, {slice_length_sql}) AS words)"
        ),
    )
    diagonals = hits.groupBy(
        "doc_id", "template", "slack", F.expr("place - template_place AS diagonal")
    )
    bands = _select_diagonal_bands(diagonals.agg(F.collect_set("hit").alias("hits")))
    return _verify_spans(bands.join(F.broadcast(template_df), "template"))


def _select_diagonal_bands(diagonals: DataFrame) -> DataFrame:
    """Merge the `hits` within `slack` of each diagonal that has the most votes in that range.

    Ties go to the higher diagonal. Diagonals are bucketed into strips of width `slack + 1`. Only a strip's top
    diagonal can be a local maximum, and all its neighbours lie in that strip or the two adjacent ones.
    """
    strip_offsets_sql = "if(slack = 0, array(0), array(-1, 0, 1))"
    replicated = diagonals.selectExpr(
        "*", "size(hits) AS votes", f"explode({strip_offsets_sql}) AS step"
    )
    strips = replicated.groupBy(
        "doc_id",
        "template",
        "slack",
        F.expr("floor(diagonal / (slack + 1)) + step AS strip"),
    ).agg(
        F.expr("max(struct(votes, diagonal)) FILTER (WHERE step = 0) AS best"),
        F.expr("collect_list(struct(votes, diagonal, hits)) AS rivals"),
    )
    bands = with_columns_evaluated_once(
        strips,
        band=F.expr(
            "filter(rivals, rival -> abs(rival.diagonal - best.diagonal) <= slack)"
        ),
    )
    local_maxima = bands.filter("array_max(band).diagonal = best.diagonal")
    merged = with_columns_evaluated_once(
        local_maxima, hits=F.expr("sort_array(array_distinct(flatten(band.hits)))")
    )
    return merged.select("doc_id", "template", "hits")


def _template_rows(templates: Sequence[Template]) -> Iterator[tuple]:
    """Yield a tokenized row per template, including `slack`: the number of words a match may insert or delete."""
    for index, (label, text, min_score) in enumerate(templates):
        words = re.findall(WORD, text.encode().lower().decode())
        if len(words) < GRAM_WORDS or not 0 < min_score <= 1:
            raise ValueError(
                f"template {label!r} needs {GRAM_WORDS} words and a score above 0, up to 1"
            )
        yield index, label, words, float(min_score), int((1 - min_score) * len(words))


def _hash_ngrams(df: DataFrame, *columns: str) -> DataFrame:
    """Explode `words` into one row per n-gram, with its position (`place`) and hash (`gram`)."""
    ngram_sql = ", ".join(
        f"get(words, place + {offset})" for offset in range(GRAM_WORDS)
    )
    exploded = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    ngram_starts = exploded.filter(f"place + {GRAM_WORDS} <= size(words)")
    return ngram_starts.selectExpr(*columns, "place", f"xxhash64({ngram_sql}) AS gram")


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Reconstruct each band's span from its hits and keep the spans that meet the template's `min_score`."""
    segment_sql = f"slice(hit.words, 1, coalesce(get(hits, i + 1).place - hit.place, {GRAM_WORDS}))"
    spans = with_columns_evaluated_once(
        bands,
        span=F.expr(
            f"array_join(flatten(transform(hits, (hit, i) -> {segment_sql})), ' ')"
        ),
    )
    spans = spans.selectExpr(
        "* EXCEPT (words, span)", "array_join(words, ' ') AS wording", "span AS words"
    )
    # Most bands are a single spurious hit, which the length check rejects before computing the edit distance.
    score_sql = (
        "1 - levenshtein(words, wording) / greatest(length(words), length(wording))"
    )
    scored = with_columns_evaluated_once(
        spans,
        score=F.expr(
            f"if(length(words) >= min_score * length(wording), {score_sql}, 0)"
        ),
    )
    return scored.filter("score >= min_score").selectExpr(
        "doc_id",
        "template",
        "label",
        "bigint(array_min(hits.place)) AS first_word",
        f"bigint(array_max(hits.place)) + {GRAM_WORDS - 1} AS last_word",
        "size(array_distinct(hits.place)) AS votes",
        "score",
        "words",
    )
